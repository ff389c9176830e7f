-- Distinct questions per UTC month, with those answered and those closed.
WITH q AS (SELECT DISTINCT Id, CreationDate, ClosedDate FROM forum_posts WHERE PostTypeId = 1),
     a AS (SELECT DISTINCT ParentId AS Id FROM forum_posts WHERE PostTypeId = 2 AND ParentId IS NOT NULL)
SELECT date_trunc('month', CAST(timezone('UTC', q.CreationDate) AS DATE))::DATE AS Month, count(*) AS Questions,
       count(a.Id) AS Answered, count(q.ClosedDate) AS Closed
FROM q LEFT JOIN a ON q.Id = a.Id GROUP BY 1
