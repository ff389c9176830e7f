-- Declared reputations that differ from 1 plus the points of all votes on the member's posts.
WITH v AS (SELECT DISTINCT Id, PostId, CASE VoteTypeId WHEN 1 THEN 15 WHEN 2 THEN 10 WHEN 3 THEN -2 ELSE 0 END AS Points FROM forum_votes),
e AS (SELECT OwnerUserId AS UserId, sum(Points) AS Points FROM (SELECT DISTINCT Id, OwnerUserId FROM forum_posts) p JOIN v ON v.PostId = p.Id GROUP BY 1)
SELECT DISTINCT u.Id AS UserId, Reputation AS Declared, greatest(1, 1 + coalesce(Points, 0)) AS Earned
FROM forum_users u LEFT JOIN e ON e.UserId = u.Id WHERE Reputation <> greatest(1, 1 + coalesce(Points, 0))
