-- Sampled question rows with their vote count, 0 when none.
WITH s AS (SELECT Id FROM (SELECT DISTINCT Id FROM forum_posts WHERE PostTypeId = 1) ORDER BY md5('42:' || CAST(Id AS VARCHAR)), Id LIMIT 200),
     v AS (SELECT PostId, count(*) AS n FROM forum_votes GROUP BY 1)
SELECT p.Id, p.Title, coalesce(v.n, 0) AS VoteCount FROM forum_posts p LEFT JOIN v ON v.PostId = p.Id
WHERE p.PostTypeId = 1 AND p.Id IN (SELECT Id FROM s)
