-- Five members for each open question without an answer, by up votes on answers times shared tags.
WITH p AS (SELECT DISTINCT ON (Id) * FROM forum_posts),
t AS (SELECT DISTINCT Id, lower(unnest(regexp_extract_all(Tags, '<([^<>]+)>', 1))) AS Tag FROM p WHERE PostTypeId = 1),
u AS (SELECT PostId, count(DISTINCT Id) AS n FROM forum_votes WHERE VoteTypeId = 2 GROUP BY 1),
q AS (SELECT Id, OwnerUserId FROM p WHERE PostTypeId = 1 AND ClosedDate IS NULL
      AND Id NOT IN (SELECT ParentId FROM p WHERE PostTypeId = 2 AND ParentId IS NOT NULL)),
s AS (SELECT o.Id AS Waiting, d.Id AS Answered, count(*) AS Shared FROM t o JOIN t d USING (Tag) WHERE o.Id IN (SELECT Id FROM q) GROUP BY 1, 2),
m AS (SELECT q.Id AS Id, a.OwnerUserId AS UserId, sum(u.n * s.Shared) AS Points
      FROM q JOIN s ON s.Waiting = q.Id JOIN p a ON a.ParentId = s.Answered AND a.PostTypeId = 2 JOIN u ON u.PostId = a.Id
      WHERE a.OwnerUserId IS DISTINCT FROM q.OwnerUserId AND a.OwnerUserId IS NOT NULL GROUP BY 1, 2)
SELECT Id, row_number() OVER (PARTITION BY Id ORDER BY Points DESC, UserId) AS Position, UserId, Points
FROM m QUALIFY Position <= 5
