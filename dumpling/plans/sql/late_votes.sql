-- Distinct votes that arrived more than two days after their vote day.
SELECT DISTINCT Id, PostId, CreationDate, ArrivedAt,
       CAST(floor((epoch_us(ArrivedAt) - epoch_us(CreationDate)) / 1000000.0) AS BIGINT) AS DelaySeconds
FROM forum_votes WHERE epoch_us(ArrivedAt) > epoch_us(CreationDate) + 172800000000
