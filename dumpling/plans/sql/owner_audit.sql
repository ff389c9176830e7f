-- Questions and answers without an author or whose author has no profile.
WITH p AS (SELECT DISTINCT Id, OwnerUserId, OwnerDisplayName FROM forum_posts WHERE PostTypeId IN (1, 2))
SELECT Id, OwnerUserId, OwnerDisplayName,
       CASE WHEN OwnerUserId IS NULL THEN 'no_owner' ELSE 'unknown_owner' END AS Issue
FROM p WHERE OwnerUserId IS NULL OR OwnerUserId NOT IN (SELECT Id FROM forum_users)
