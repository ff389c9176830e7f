-- Posts whose declared score differs from distinct up votes minus down votes.
WITH v AS (SELECT DISTINCT Id, PostId, VoteTypeId FROM forum_votes WHERE VoteTypeId IN (2, 3)),
     f AS (SELECT PostId, sum(CASE WHEN VoteTypeId = 2 THEN 1 ELSE -1 END) AS Found FROM v GROUP BY 1),
     p AS (SELECT DISTINCT Id, Score FROM forum_posts)
SELECT p.Id, p.Score AS Declared, CAST(coalesce(f.Found, 0) AS BIGINT) AS Found
FROM p LEFT JOIN f ON p.Id = f.PostId WHERE p.Score IS DISTINCT FROM coalesce(f.Found, 0)
