-- The ten members with the most up votes on their answers under each tag.
WITH p AS (SELECT DISTINCT ON (Id) * FROM forum_posts),
t AS (SELECT DISTINCT Id, lower(unnest(regexp_extract_all(Tags, '<([^<>]+)>', 1))) AS Tag FROM p WHERE PostTypeId = 1),
u AS (SELECT PostId, count(DISTINCT Id) AS n FROM forum_votes WHERE VoteTypeId = 2 GROUP BY 1),
m AS (SELECT Tag, a.OwnerUserId AS UserId, sum(coalesce(u.n, 0)) AS UpVotes, count(*) AS Answers
      FROM p a JOIN t ON a.ParentId = t.Id LEFT JOIN u ON u.PostId = a.Id
      WHERE a.PostTypeId = 2 AND a.OwnerUserId IS NOT NULL GROUP BY 1, 2 HAVING sum(coalesce(u.n, 0)) > 0)
SELECT Tag, row_number() OVER (PARTITION BY Tag ORDER BY UpVotes DESC, UserId) AS Position, UserId, UpVotes, Answers
FROM m QUALIFY Position <= 10
