-- Comment rows found per distinct post.
WITH p AS (SELECT DISTINCT Id FROM forum_posts), c AS (SELECT PostId, count(*) AS n FROM forum_comments GROUP BY 1)
SELECT p.Id, coalesce(c.n, 0) AS CommentCount_Comment FROM p LEFT JOIN c ON c.PostId = p.Id
