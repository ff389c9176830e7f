-- Questions kept when the first 13 hex digits of md5('42:' || Id), as a fraction of 2^52, fall below 0.01.
WITH q AS (SELECT DISTINCT Id, CreationDate, Title FROM forum_posts WHERE PostTypeId = 1)
SELECT Id, CreationDate, Title FROM q
WHERE CAST(CAST(('0x' || substr(md5('42:' || CAST(Id AS VARCHAR)), 1, 13)) AS BIGINT) AS DOUBLE) / 4503599627370496.0 < 0.01
