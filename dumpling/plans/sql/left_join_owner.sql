-- Sampled question rows with every matching owner row; the owner's CreationDate is suffixed _User.
WITH s AS (SELECT Id FROM (SELECT DISTINCT Id FROM forum_posts WHERE PostTypeId = 1) ORDER BY md5('42:' || CAST(Id AS VARCHAR)), Id LIMIT 200)
SELECT p.Id, p.OwnerUserId, p.CreationDate, u.Reputation, u.CreationDate AS CreationDate_User
FROM forum_posts p LEFT JOIN forum_users u ON u.Id = p.OwnerUserId
WHERE p.PostTypeId = 1 AND p.Id IN (SELECT Id FROM s)
