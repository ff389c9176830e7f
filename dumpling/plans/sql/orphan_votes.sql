-- Votes whose post is missing, per post: distinct votes and first and last vote day.
WITH v AS (SELECT DISTINCT Id, PostId, CreationDate FROM forum_votes)
SELECT PostId, count(*) AS Votes, min(CreationDate) AS FirstDay, max(CreationDate) AS LastDay
FROM v WHERE PostId NOT IN (SELECT Id FROM forum_posts) GROUP BY 1
