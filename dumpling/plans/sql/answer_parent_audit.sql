-- Answers whose parent is missing or not a question.
WITH a AS (SELECT DISTINCT Id, ParentId FROM forum_posts WHERE PostTypeId = 2)
SELECT Id, ParentId,
       CASE WHEN ParentId IS NULL OR ParentId NOT IN (SELECT Id FROM forum_posts) THEN 'missing' ELSE 'not_question' END AS Issue
FROM a
WHERE ParentId IS NULL OR ParentId NOT IN (SELECT Id FROM forum_posts WHERE PostTypeId = 1)
