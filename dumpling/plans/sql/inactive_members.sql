-- Members who never posted, commented or cast a recorded vote, with their earliest join time.
SELECT Id, min(CreationDate) AS CreationDate FROM forum_users
WHERE Id NOT IN (SELECT OwnerUserId FROM forum_posts WHERE OwnerUserId IS NOT NULL)
  AND Id NOT IN (SELECT UserId FROM forum_comments WHERE UserId IS NOT NULL)
  AND Id NOT IN (SELECT UserId FROM forum_votes WHERE UserId IS NOT NULL)
GROUP BY Id
