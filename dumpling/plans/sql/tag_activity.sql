-- Per tag: questions, answers to them, distinct comments and votes on both.
WITH q AS (SELECT DISTINCT Id, Tags FROM forum_posts WHERE PostTypeId = 1),
     qt AS (SELECT DISTINCT Id, lower(unnest(regexp_extract_all(coalesce(Tags, ''), '<([^<>]*)>', 1))) AS Tag FROM q),
     qtt AS (SELECT * FROM qt WHERE Tag <> ''),
     a AS (SELECT DISTINCT Id, ParentId FROM forum_posts WHERE PostTypeId = 2 AND ParentId IS NOT NULL),
     tp AS (SELECT Id, Tag, 1 AS q FROM qtt UNION SELECT a.Id, qtt.Tag, 0 FROM a JOIN qtt ON a.ParentId = qtt.Id),
     c AS (SELECT PostId, count(DISTINCT Id) AS n FROM forum_comments GROUP BY 1),
     v AS (SELECT PostId, count(DISTINCT Id) AS n FROM forum_votes GROUP BY 1)
SELECT Tag, CAST(sum(q) AS BIGINT) AS Questions, CAST(sum(1 - q) AS BIGINT) AS Answers,
       CAST(coalesce(sum(c.n), 0) AS BIGINT) AS Comments, CAST(coalesce(sum(v.n), 0) AS BIGINT) AS Votes
FROM tp LEFT JOIN c ON tp.Id = c.PostId LEFT JOIN v ON tp.Id = v.PostId GROUP BY Tag
