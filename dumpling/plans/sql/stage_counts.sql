-- Rows seen and kept at each stage of the sampled question report.
WITH s AS (SELECT Id FROM (SELECT DISTINCT Id FROM forum_posts WHERE PostTypeId = 1) ORDER BY md5('42:' || CAST(Id AS VARCHAR)), Id LIMIT 200),
     sp AS (SELECT * FROM forum_posts WHERE PostTypeId = 1 AND Id IN (SELECT Id FROM s)),
     kc AS (SELECT * FROM forum_comments WHERE PostId IN (SELECT Id FROM s)),
     rep AS (SELECT sp.Id FROM sp LEFT JOIN forum_users u ON u.Id = sp.OwnerUserId)
SELECT 'posts' AS Stage, (SELECT count(*) FROM forum_posts WHERE PostTypeId = 1) AS Seen, (SELECT count(*) FROM sp) AS Kept
UNION ALL SELECT 'comments', (SELECT count(*) FROM forum_comments), (SELECT count(*) FROM kc)
UNION ALL SELECT 'votes', (SELECT count(*) FROM forum_votes), (SELECT count(*) FROM forum_votes WHERE PostId IN (SELECT Id FROM s))
UNION ALL SELECT 'users', (SELECT count(*) FROM forum_users),
  (SELECT count(*) FROM forum_users WHERE Id IN (SELECT OwnerUserId FROM sp) OR Id IN (SELECT UserId FROM kc))
UNION ALL SELECT 'report', (SELECT count(*) FROM rep), (SELECT count(*) FROM rep)
