-- Sampled questions with exactly their comments, votes, owners and commenters, as (TableName, Id).
WITH s AS (SELECT Id FROM (SELECT DISTINCT Id FROM forum_posts WHERE PostTypeId = 1) ORDER BY md5('42:' || CAST(Id AS VARCHAR)), Id LIMIT 200),
     c AS (SELECT * FROM forum_comments WHERE PostId IN (SELECT Id FROM s))
SELECT DISTINCT 'posts' AS TableName, Id FROM s
UNION SELECT 'comments', Id FROM c
UNION SELECT 'votes', Id FROM forum_votes WHERE PostId IN (SELECT Id FROM s)
UNION SELECT 'users', Id FROM forum_users WHERE Id IN (SELECT OwnerUserId FROM forum_posts WHERE PostTypeId = 1 AND Id IN (SELECT Id FROM s)) OR Id IN (SELECT UserId FROM c)
