-- Unordered pairs of different lower-cased tags sharing a question.
WITH q AS (SELECT DISTINCT Id, Tags FROM forum_posts WHERE PostTypeId = 1),
     t AS (SELECT DISTINCT Id, lower(unnest(regexp_extract_all(coalesce(Tags, ''), '<([^<>]*)>', 1))) AS Tag FROM q),
     tt AS (SELECT * FROM t WHERE Tag <> '')
SELECT a.Tag AS TagA, b.Tag AS TagB, count(*) AS Questions
FROM tt a JOIN tt b ON a.Id = b.Id AND a.Tag < b.Tag GROUP BY 1, 2
