-- Comments on the 200 sampled questions.
WITH s AS (SELECT Id FROM (SELECT DISTINCT Id FROM forum_posts WHERE PostTypeId = 1) ORDER BY md5('42:' || CAST(Id AS VARCHAR)), Id LIMIT 200)
SELECT * FROM forum_comments WHERE PostId IN (SELECT Id FROM s)
