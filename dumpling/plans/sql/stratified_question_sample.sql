-- Up to 20 questions per UTC creation year, ranked by md5('42:' || Id), ties by Id.
WITH c AS (SELECT DISTINCT Id, CAST(year(timezone('UTC', CreationDate)) AS INTEGER) AS Year FROM forum_posts WHERE PostTypeId = 1)
SELECT Year, Id, CAST(row_number() OVER (PARTITION BY Year ORDER BY md5('42:' || CAST(Id AS VARCHAR)), Id) AS INTEGER) AS Rank
FROM c QUALIFY Rank <= 20
