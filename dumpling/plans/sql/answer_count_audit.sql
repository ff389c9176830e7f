-- Questions whose declared answer count differs from the distinct answers present.
WITH q AS (SELECT DISTINCT Id, AnswerCount FROM forum_posts WHERE PostTypeId = 1),
     a AS (SELECT ParentId, count(DISTINCT Id) AS n FROM forum_posts WHERE PostTypeId = 2 GROUP BY 1)
SELECT q.Id, q.AnswerCount AS Declared, coalesce(a.n, 0) AS Found
FROM q LEFT JOIN a ON q.Id = a.ParentId WHERE coalesce(q.AnswerCount, 0) <> coalesce(a.n, 0)
