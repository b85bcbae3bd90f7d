-- Location and API pairs whose newest payload is older than 48 hours before the run, or absent.
WITH last AS (
  SELECT 'open-meteo' AS api, l.city, (SELECT max(ingested_at) FROM weather_raw b WHERE b.city = l.city) AS t FROM locations l
  UNION ALL
  SELECT 'TomTom API', l.city, (SELECT max(ingested_at) FROM landmark_raw b WHERE b.city = l.city) FROM locations l
)
SELECT api, city, t AS last_ingested_at,
       CAST((epoch_us(TIMESTAMP '2026-04-01 12:00:00') - epoch_us(t)) // 3600000000 AS BIGINT) AS hours_since
FROM last WHERE t IS NULL OR t < TIMESTAMP '2026-03-30 12:00:00'
