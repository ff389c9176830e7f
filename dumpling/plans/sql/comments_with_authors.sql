-- Each distinct comment with every matching distinct member version's name and reputation.
WITH c AS (SELECT DISTINCT Id, PostId, UserId, UserDisplayName FROM forum_comments),
     u AS (SELECT DISTINCT Id, DisplayName, Reputation FROM forum_users)
SELECT c.Id, c.PostId, c.UserId, CASE WHEN c.UserId IS NULL THEN c.UserDisplayName ELSE u.DisplayName END AS AuthorName, u.Reputation
FROM c LEFT JOIN u ON c.UserId = u.Id
