-- Each question with its answer ids and the comment ids on it and on its answers.
WITH q AS (SELECT DISTINCT Id, Title, AcceptedAnswerId FROM forum_posts WHERE PostTypeId = 1),
     a AS (SELECT DISTINCT Id, ParentId FROM forum_posts WHERE PostTypeId = 2 AND ParentId IS NOT NULL),
     aid AS (SELECT ParentId AS Id, list_sort(list(Id)) AS AnswerIds FROM a GROUP BY 1),
     route AS (SELECT Id AS PostId, Id AS Q FROM q UNION ALL SELECT Id, ParentId FROM a),
     cid AS (SELECT r.Q AS Id, list_sort(list(DISTINCT c.Id)) AS CommentIds FROM forum_comments c JOIN route r ON c.PostId = r.PostId GROUP BY 1)
SELECT q.Id, q.Title, coalesce(aid.AnswerIds, []) AS AnswerIds, coalesce(cid.CommentIds, []) AS CommentIds,
       coalesce(list_contains(coalesce(aid.AnswerIds, []), q.AcceptedAnswerId), false) AS AcceptedIsPresent
FROM q LEFT JOIN aid ON aid.Id = q.Id LEFT JOIN cid ON cid.Id = q.Id
