WITH store AS (SELECT DISTINCT timezone('UTC', CAST(sk AS TIMESTAMPTZ)) AS gap_end FROM snapshot_writes),
spaced AS (SELECT lag(gap_end) OVER (ORDER BY gap_end) AS gap_start, gap_end FROM store)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds FROM spaced
WHERE epoch_us(gap_end) - epoch_us(gap_start) > 3600000000
