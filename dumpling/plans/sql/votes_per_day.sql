-- Distinct votes per UTC day, with up (type 2) and down (type 3) votes apart.
WITH v AS (SELECT DISTINCT Id, VoteTypeId, CreationDate FROM forum_votes)
SELECT CAST(timezone('UTC', CreationDate) AS DATE) AS Day, count(*) AS Votes,
       count(*) FILTER (WHERE VoteTypeId = 2) AS UpVotes, count(*) FILTER (WHERE VoteTypeId = 3) AS DownVotes
FROM v GROUP BY 1
