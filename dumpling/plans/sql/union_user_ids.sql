-- Distinct owner and commenter ids of the sampled questions.
WITH s AS (SELECT Id FROM (SELECT DISTINCT Id FROM forum_posts WHERE PostTypeId = 1) ORDER BY md5('42:' || CAST(Id AS VARCHAR)), Id LIMIT 200)
SELECT OwnerUserId AS Id FROM forum_posts WHERE PostTypeId = 1 AND Id IN (SELECT Id FROM s) AND OwnerUserId IS NOT NULL
UNION SELECT UserId FROM forum_comments WHERE PostId IN (SELECT Id FROM s) AND UserId IS NOT NULL
