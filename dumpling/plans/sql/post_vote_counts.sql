-- Vote rows per post, every type and every copy counting one.
SELECT PostId, count(*) AS VoteCount FROM forum_votes GROUP BY 1
