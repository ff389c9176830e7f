-- Time from each answered question to its first answer, in whole seconds rounded down.
WITH q AS (SELECT DISTINCT Id, CreationDate FROM forum_posts WHERE PostTypeId = 1),
     f AS (SELECT ParentId AS Id, min(CreationDate) AS FirstAnswerAt FROM forum_posts WHERE PostTypeId = 2 AND ParentId IS NOT NULL GROUP BY 1)
SELECT q.Id, f.FirstAnswerAt, CAST(floor((epoch_us(f.FirstAnswerAt) - epoch_us(q.CreationDate)) / 1000000.0) AS BIGINT) AS Seconds
FROM q JOIN f ON q.Id = f.Id
