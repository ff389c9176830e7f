-- Vote rows per sampled question.
WITH s AS (SELECT Id FROM (SELECT DISTINCT Id FROM forum_posts WHERE PostTypeId = 1) ORDER BY md5('42:' || CAST(Id AS VARCHAR)), Id LIMIT 200)
SELECT PostId, count(*) AS VoteCount FROM forum_votes WHERE PostId IN (SELECT Id FROM s) GROUP BY 1
