-- Rows stored after a row (smaller id) fetched more than an hour later.
WITH b AS (
  SELECT DISTINCT 'weather_raw' AS table_name, id, city, ingested_at FROM weather_raw
  UNION ALL
  SELECT DISTINCT 'landmark_raw', id, city, ingested_at FROM landmark_raw
), m AS (
  SELECT *, max(ingested_at) OVER (PARTITION BY table_name ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM b
)
SELECT table_name, id, city, ingested_at, CAST((epoch_us(m) - epoch_us(ingested_at)) // 1000000 AS BIGINT) AS lateness_seconds
FROM m WHERE m > ingested_at + INTERVAL 1 HOUR
