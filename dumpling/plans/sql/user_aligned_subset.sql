-- 50 sampled members with their posts, comments and the votes on their posts, as (TableName, Id).
WITH m AS (SELECT Id FROM (SELECT DISTINCT Id FROM forum_users) ORDER BY md5('7:' || CAST(Id AS VARCHAR)), Id LIMIT 50),
     p AS (SELECT DISTINCT Id FROM forum_posts WHERE OwnerUserId IN (SELECT Id FROM m))
SELECT 'users' AS TableName, Id FROM m
UNION SELECT 'posts', Id FROM p
UNION SELECT 'comments', Id FROM forum_comments WHERE UserId IN (SELECT Id FROM m)
UNION SELECT 'votes', Id FROM forum_votes WHERE PostId IN (SELECT Id FROM p)
