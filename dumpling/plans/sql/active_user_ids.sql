-- Member ids that own posts or wrote comments, with their roles and whether a profile exists.
WITH o AS (SELECT DISTINCT OwnerUserId AS UserId FROM forum_posts WHERE OwnerUserId IS NOT NULL),
     c AS (SELECT DISTINCT UserId FROM forum_comments WHERE UserId IS NOT NULL),
     a AS (SELECT UserId FROM o UNION SELECT UserId FROM c)
SELECT a.UserId, a.UserId IN (SELECT UserId FROM o) AS IsOwner, a.UserId IN (SELECT UserId FROM c) AS IsCommenter,
       a.UserId IN (SELECT Id FROM forum_users) AS HasProfile
FROM a
