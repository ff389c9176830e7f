-- Post ids on more than one row of the full question report.
WITH rep AS (SELECT p.Id FROM forum_posts p LEFT JOIN forum_users u ON u.Id = p.OwnerUserId WHERE p.PostTypeId = 1)
SELECT Id, count(*) AS Rows FROM rep GROUP BY Id HAVING count(*) > 1
