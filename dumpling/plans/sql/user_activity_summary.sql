-- Per member: distinct questions, answers, comments and votes cast.
WITH u AS (SELECT DISTINCT Id FROM forum_users)
SELECT u.Id AS UserId,
  (SELECT count(DISTINCT p.Id) FROM forum_posts p WHERE p.OwnerUserId = u.Id AND p.PostTypeId = 1) AS Questions,
  (SELECT count(DISTINCT p.Id) FROM forum_posts p WHERE p.OwnerUserId = u.Id AND p.PostTypeId = 2) AS Answers,
  (SELECT count(DISTINCT c.Id) FROM forum_comments c WHERE c.UserId = u.Id) AS Comments,
  (SELECT count(DISTINCT v.Id) FROM forum_votes v WHERE v.UserId = u.Id) AS VotesCast
FROM u
