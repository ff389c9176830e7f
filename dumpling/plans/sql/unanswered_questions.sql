-- Open questions with no answer row present.
SELECT DISTINCT Id, CreationDate, Title, Tags FROM forum_posts p
WHERE PostTypeId = 1 AND ClosedDate IS NULL
  AND NOT EXISTS (SELECT 1 FROM forum_posts a WHERE a.PostTypeId = 2 AND a.ParentId = p.Id)
