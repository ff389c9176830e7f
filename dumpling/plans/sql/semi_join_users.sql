-- Member rows of owners of the sampled questions and of authors of their comments.
WITH s AS (SELECT Id FROM (SELECT DISTINCT Id FROM forum_posts WHERE PostTypeId = 1) ORDER BY md5('42:' || CAST(Id AS VARCHAR)), Id LIMIT 200)
SELECT * FROM forum_users WHERE Id IN (SELECT OwnerUserId FROM forum_posts WHERE PostTypeId = 1 AND Id IN (SELECT Id FROM s))
   OR Id IN (SELECT UserId FROM forum_comments WHERE PostId IN (SELECT Id FROM s))
