-- The report for 50 sampled questions carrying the most common tag.
WITH q AS (SELECT DISTINCT Id, Tags FROM forum_posts WHERE PostTypeId = 1),
     qt AS (SELECT DISTINCT Id, lower(unnest(regexp_extract_all(coalesce(Tags, ''), '<([^<>]*)>', 1))) AS Tag FROM q),
     top AS (SELECT Tag FROM qt WHERE Tag <> '' GROUP BY Tag ORDER BY count(*) DESC, Tag LIMIT 1),
     s AS (SELECT Id FROM qt WHERE Tag = (SELECT Tag FROM top) ORDER BY md5('42:' || CAST(Id AS VARCHAR)), Id LIMIT 50),
     c AS (SELECT PostId, count(*) AS n FROM forum_comments GROUP BY 1),
     v AS (SELECT PostId, count(*) AS n FROM forum_votes GROUP BY 1)
SELECT p.Id, p.Title, p.Tags, coalesce(c.n, 0) AS CommentCount_Comment, coalesce(v.n, 0) AS VoteCount, u.Reputation
FROM forum_posts p JOIN s ON p.Id = s.Id LEFT JOIN c ON c.PostId = p.Id LEFT JOIN v ON v.PostId = p.Id
LEFT JOIN forum_users u ON u.Id = p.OwnerUserId
WHERE p.PostTypeId = 1
