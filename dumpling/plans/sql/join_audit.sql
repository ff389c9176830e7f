-- Posts whose declared comment count differs from the comments found, and comments on missing posts.
WITH c AS (SELECT DISTINCT Id, PostId FROM forum_comments),
     f AS (SELECT PostId, count(*) AS Found FROM c GROUP BY 1),
     p AS (SELECT DISTINCT Id, CommentCount FROM forum_posts)
SELECT p.Id, 'count_mismatch' AS Issue, p.CommentCount AS Declared, coalesce(f.Found, 0) AS Found
FROM p LEFT JOIN f ON p.Id = f.PostId WHERE p.CommentCount IS DISTINCT FROM coalesce(f.Found, 0)
UNION ALL
SELECT f.PostId, 'orphan', NULL, f.Found FROM f WHERE f.PostId NOT IN (SELECT Id FROM forum_posts)
