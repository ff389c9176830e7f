-- Distinct votes per post split by kind, with bounty total and net score.
WITH v AS (SELECT DISTINCT Id, PostId, VoteTypeId, BountyAmount FROM forum_votes)
SELECT PostId, count(*) AS Votes, count(*) FILTER (WHERE VoteTypeId = 2) AS UpVotes,
       count(*) FILTER (WHERE VoteTypeId = 3) AS DownVotes, count(*) FILTER (WHERE VoteTypeId = 5) AS Favorites,
       CAST(coalesce(sum(BountyAmount) FILTER (WHERE VoteTypeId = 8), 0) AS BIGINT) AS BountyTotal,
       count(*) FILTER (WHERE VoteTypeId = 2) - count(*) FILTER (WHERE VoteTypeId = 3) AS Net
FROM v GROUP BY 1
