-- Code spans of each distinct post body, in order.
WITH p AS (SELECT DISTINCT Id, Body FROM forum_posts),
     x AS (SELECT Id, regexp_extract_all(coalesce(Body, ''), '(?s)<code(?:\s[^>]*)?>(.*?)</code>', 1) AS codes FROM p)
SELECT Id, CAST(generate_subscripts(codes, 1) AS INTEGER) AS Pos, unnest(codes) AS Code FROM x
