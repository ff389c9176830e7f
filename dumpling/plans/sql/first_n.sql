-- The first 100 post rows by ascending Id, repeated rows adjacent.
SELECT CAST(row_number() OVER (ORDER BY Id, PostTypeId, CreationDate, Title, OwnerUserId) AS BIGINT) AS Pos,
       Id, PostTypeId, CreationDate, Title, OwnerUserId
FROM forum_posts QUALIFY Pos <= 100
