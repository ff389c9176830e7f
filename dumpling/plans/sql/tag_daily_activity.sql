-- Per tag and UTC day: questions asked, answers posted to them, and distinct votes cast on both.
WITH q AS (SELECT DISTINCT Id, Tags, CreationDate FROM forum_posts WHERE PostTypeId = 1),
     qt AS (SELECT DISTINCT Id, CreationDate, lower(unnest(regexp_extract_all(coalesce(Tags, ''), '<([^<>]*)>', 1))) AS Tag FROM q),
     qtt AS (SELECT * FROM qt WHERE Tag <> ''),
     a AS (SELECT DISTINCT Id, ParentId, CreationDate FROM forum_posts WHERE PostTypeId = 2 AND ParentId IS NOT NULL),
     ans_tags AS (SELECT DISTINCT a.Id, a.CreationDate, t.Tag FROM a JOIN (SELECT DISTINCT Id, Tag FROM qtt) t ON a.ParentId = t.Id),
     tp AS (SELECT Id, Tag FROM qtt UNION SELECT Id, Tag FROM ans_tags),
     v AS (SELECT DISTINCT Id, PostId, CreationDate FROM forum_votes),
     parts AS (
       SELECT Tag, CAST(timezone('UTC', CreationDate) AS DATE) AS Day, 1 AS q, 0 AS a, 0 AS v FROM qtt
       UNION ALL SELECT Tag, CAST(timezone('UTC', CreationDate) AS DATE), 0, 1, 0 FROM ans_tags
       UNION ALL SELECT tp.Tag, CAST(timezone('UTC', v.CreationDate) AS DATE), 0, 0, 1 FROM v JOIN tp ON v.PostId = tp.Id)
SELECT Tag, Day, CAST(sum(q) AS BIGINT) AS Questions, CAST(sum(a) AS BIGINT) AS Answers, CAST(sum(v) AS BIGINT) AS Votes
FROM parts GROUP BY Tag, Day
