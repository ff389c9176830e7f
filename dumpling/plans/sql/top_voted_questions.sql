-- The ten questions with the most distinct up votes.
WITH q AS (SELECT DISTINCT Id, Title FROM forum_posts WHERE PostTypeId = 1),
     u AS (SELECT PostId, count(DISTINCT Id) AS n FROM forum_votes WHERE VoteTypeId = 2 GROUP BY 1),
     r AS (SELECT q.Id, q.Title, coalesce(u.n, 0) AS UpVotes FROM q LEFT JOIN u ON q.Id = u.PostId)
SELECT CAST(row_number() OVER (ORDER BY UpVotes DESC, Id) AS INTEGER) AS Rank, Id, Title, UpVotes
FROM r ORDER BY UpVotes DESC, Id LIMIT 10
