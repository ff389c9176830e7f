-- The ten members with the most distinct comments.
WITH c AS (SELECT DISTINCT Id, UserId, PostId FROM forum_comments WHERE UserId IS NOT NULL),
     u AS (SELECT UserId, count(*) AS Comments, count(DISTINCT PostId) AS Posts FROM c GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY Comments DESC, UserId) AS INTEGER) AS Rank, UserId, Comments, Posts
FROM u ORDER BY Comments DESC, UserId LIMIT 10
