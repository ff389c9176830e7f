-- Up to five answered questions for each open unanswered one, by the share of common title words.
WITH p AS (SELECT DISTINCT ON (Id) Id, PostTypeId, ParentId, ClosedDate, list_distinct(regexp_extract_all(lower(Title), '[\p{L}\p{Nd}]+')) AS w FROM forum_posts),
a AS (SELECT DISTINCT ParentId AS Id FROM p WHERE PostTypeId = 2 AND ParentId IS NOT NULL),
t AS (SELECT q.Id, x.Id AS AnsweredId, len(list_intersect(q.w, x.w)) AS n, len(q.w) + len(x.w) AS m
      FROM p q JOIN p x ON q.PostTypeId = 1 AND x.PostTypeId = 1 AND list_has_any(q.w, x.w)
      WHERE q.ClosedDate IS NULL AND q.Id NOT IN (SELECT Id FROM a) AND x.Id IN (SELECT Id FROM a))
SELECT Id, row_number() OVER (PARTITION BY Id ORDER BY n / (m - n) DESC, AnsweredId) AS Position, AnsweredId, n / (m - n) AS Likeness
FROM t WHERE 2 * n >= m - n QUALIFY Position <= 5
