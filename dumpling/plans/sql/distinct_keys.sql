-- Distinct sampled post ids, owner ids and commenter ids.
WITH s AS (SELECT Id FROM (SELECT DISTINCT Id FROM forum_posts WHERE PostTypeId = 1) ORDER BY md5('42:' || CAST(Id AS VARCHAR)), Id LIMIT 200)
SELECT 'post' AS KeyKind, Id FROM s
UNION SELECT 'owner', OwnerUserId FROM forum_posts WHERE PostTypeId = 1 AND Id IN (SELECT Id FROM s) AND OwnerUserId IS NOT NULL
UNION SELECT 'commenter', UserId FROM forum_comments WHERE PostId IN (SELECT Id FROM s) AND UserId IS NOT NULL
