-- Ids on more than one row per forum table, with the number of distinct full rows.
SELECT 'forum_posts' AS TableName, Id, count(*) AS Rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM forum_posts p2 WHERE p2.Id = p.Id)) AS Versions FROM forum_posts p GROUP BY Id HAVING count(*) > 1
UNION ALL
SELECT 'forum_comments', Id, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM forum_comments c2 WHERE c2.Id = c.Id)) FROM forum_comments c GROUP BY Id HAVING count(*) > 1
UNION ALL
SELECT 'forum_votes', Id, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM forum_votes v2 WHERE v2.Id = v.Id)) FROM forum_votes v GROUP BY Id HAVING count(*) > 1
UNION ALL
SELECT 'forum_users', Id, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM forum_users u2 WHERE u2.Id = u.Id)) FROM forum_users u GROUP BY Id HAVING count(*) > 1
UNION ALL
SELECT 'profile_changes', ChangeId, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM profile_changes x2 WHERE x2.ChangeId = x.ChangeId)) FROM profile_changes x GROUP BY ChangeId HAVING count(*) > 1
