-- Different members of each joining month who were active so many months later.
WITH j AS (SELECT Id, date_trunc('month', min(CreationDate)) AS m FROM forum_users GROUP BY 1),
a AS (SELECT OwnerUserId AS Id, date_trunc('month', CreationDate) AS m FROM forum_posts UNION SELECT UserId, date_trunc('month', CreationDate) FROM forum_comments),
s AS (SELECT m, count(*) AS n FROM j GROUP BY 1)
SELECT CAST(timezone('UTC', j.m) AS DATE) AS JoinMonth, CAST(date_diff('month', j.m, a.m) AS INTEGER) AS MonthsLater, any_value(s.n) AS Members, count(DISTINCT j.Id) AS Active
FROM j JOIN a USING (Id) JOIN s ON s.m = j.m WHERE a.m >= j.m GROUP BY 1, 2
