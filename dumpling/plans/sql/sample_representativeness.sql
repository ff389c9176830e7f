-- Counts, means and largest gap between the distributions of the 200 sampled and all questions.
WITH q AS (SELECT DISTINCT ON (Id) Id, Score, ViewCount, AnswerCount, CommentCount FROM forum_posts WHERE PostTypeId = 1),
s AS (SELECT Id FROM q ORDER BY md5('42:' || CAST(Id AS VARCHAR)), Id LIMIT 200),
f AS (SELECT q.Id IN (SELECT Id FROM s) AS i, q.*, (SELECT count(*) FROM forum_comments WHERE PostId = q.Id) AS c, (SELECT count(*) FROM forum_votes WHERE PostId = q.Id) AS v FROM q),
m AS (SELECT i, unnest(['Score', 'ViewCount', 'AnswerCount', 'CommentCount', 'CommentCount_Comment', 'VoteCount']) AS Measure,
             unnest([Score, ViewCount, AnswerCount, CommentCount, c, v]) AS x FROM f),
g AS (SELECT Measure, i, x, sum(1) OVER w / sum(1) OVER (PARTITION BY Measure) AS a,
             sum(CAST(i AS INTEGER)) OVER w / sum(CAST(i AS INTEGER)) OVER (PARTITION BY Measure) AS b
      FROM m WHERE x IS NOT NULL WINDOW w AS (PARTITION BY Measure ORDER BY x))
SELECT Measure, count(*) AS Questions, count(*) FILTER (WHERE i) AS Sampled, avg(x) AS MeanAll, avg(x) FILTER (WHERE i) AS MeanSample, max(abs(a - b)) AS MaxGap
FROM g GROUP BY 1
