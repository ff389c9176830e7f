-- The first 1000 distinct question ids by md5('42:' || Id), ties by Id.
WITH c AS (SELECT DISTINCT Id FROM forum_posts WHERE PostTypeId = 1)
SELECT Id, CAST(row_number() OVER (ORDER BY md5('42:' || CAST(Id AS VARCHAR)), Id) AS INTEGER) AS Rank
FROM c QUALIFY Rank <= 1000
