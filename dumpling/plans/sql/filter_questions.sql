-- Question rows, every column.
SELECT * FROM forum_posts WHERE PostTypeId = 1
