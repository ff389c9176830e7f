-- Questions asked since mid-2024, or with comments or votes since then, and their counts.
WITH q AS (SELECT DISTINCT Id, CreationDate FROM forum_posts WHERE PostTypeId = 1),
c AS (SELECT PostId, count(*) AS n, count(*) FILTER (WHERE CreationDate >= TIMESTAMPTZ '2024-07-01 00:00:00+00') AS late FROM forum_comments GROUP BY 1),
v AS (SELECT PostId, count(*) AS n, count(*) FILTER (WHERE ArrivedAt >= TIMESTAMPTZ '2024-07-01 00:00:00+00') AS late FROM forum_votes GROUP BY 1)
SELECT q.Id, CASE WHEN q.CreationDate >= TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 'new' ELSE 'changed' END AS Change,
       coalesce(c.late, 0) AS NewComments, coalesce(v.late, 0) AS NewVotes, coalesce(c.n, 0) AS CommentCount_Comment, coalesce(v.n, 0) AS VoteCount
FROM q LEFT JOIN c ON c.PostId = q.Id LEFT JOIN v ON v.PostId = q.Id
WHERE q.CreationDate >= TIMESTAMPTZ '2024-07-01 00:00:00+00' OR c.late > 0 OR v.late > 0
