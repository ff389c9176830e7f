-- The first tenth (rounded up) of distinct question ids by md5('42:' || Id), ties by Id.
WITH c AS (SELECT DISTINCT Id FROM forum_posts WHERE PostTypeId = 1)
SELECT Id, row_number() OVER (ORDER BY md5('42:' || CAST(Id AS VARCHAR)), Id) AS Rank
FROM c QUALIFY Rank <= (SELECT CAST(ceil(count(*) / 10.0) AS BIGINT) FROM c)
