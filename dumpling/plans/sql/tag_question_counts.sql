-- Distinct questions per lower-cased tag, and how many of them are closed.
WITH q AS (SELECT DISTINCT Id, Tags, ClosedDate FROM forum_posts WHERE PostTypeId = 1),
     t AS (SELECT DISTINCT Id, ClosedDate, lower(unnest(regexp_extract_all(coalesce(Tags, ''), '<([^<>]*)>', 1))) AS Tag FROM q)
SELECT Tag, count(*) AS Questions, count(ClosedDate) AS Closed FROM t WHERE Tag <> '' GROUP BY 1
