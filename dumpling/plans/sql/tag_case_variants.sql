-- Tag spellings whose lower-cased form has more than one spelling.
WITH q AS (SELECT DISTINCT Id, Tags FROM forum_posts WHERE PostTypeId = 1),
     t AS (SELECT DISTINCT Id, unnest(regexp_extract_all(coalesce(Tags, ''), '<([^<>]*)>', 1)) AS Variant FROM q),
     v AS (SELECT Variant, lower(Variant) AS Tag, count(*) AS Questions FROM t WHERE Variant <> '' GROUP BY 1)
SELECT Tag, Variant, Questions FROM v WHERE Tag IN (SELECT Tag FROM v GROUP BY 1 HAVING count(*) >= 2)
