-- One row per vote id.
SELECT DISTINCT Id, PostId, VoteTypeId, UserId, BountyAmount, CreationDate, ArrivedAt FROM forum_votes
