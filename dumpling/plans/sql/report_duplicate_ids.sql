-- Post ids on more than one row of the sampled question report.
WITH s AS (SELECT Id FROM (SELECT DISTINCT Id FROM forum_posts WHERE PostTypeId = 1) ORDER BY md5('42:' || CAST(Id AS VARCHAR)), Id LIMIT 200),
     rep AS (SELECT p.Id FROM forum_posts p LEFT JOIN forum_users u ON u.Id = p.OwnerUserId WHERE p.PostTypeId = 1 AND p.Id IN (SELECT Id FROM s))
SELECT Id, count(*) AS Rows FROM rep GROUP BY Id HAVING count(*) > 1
