-- Accepted answers that are missing, not answers, or answer another question.
WITH q AS (SELECT DISTINCT Id, AcceptedAnswerId FROM forum_posts WHERE PostTypeId = 1 AND AcceptedAnswerId IS NOT NULL),
     t AS (SELECT DISTINCT Id, PostTypeId, ParentId FROM forum_posts),
     j AS (SELECT q.Id, q.AcceptedAnswerId,
                  CASE WHEN t.Id IS NULL THEN 'missing' WHEN t.PostTypeId <> 2 THEN 'not_answer'
                       WHEN t.ParentId IS DISTINCT FROM q.Id THEN 'other_question' END AS Issue
           FROM q LEFT JOIN t ON q.AcceptedAnswerId = t.Id)
SELECT * FROM j WHERE Issue IS NOT NULL
