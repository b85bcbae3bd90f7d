-- Cities with more than one distinct stored payload on one ingest day.
WITH b AS (
  SELECT DISTINCT 'weather_raw' AS table_name, id, city, ingested_at FROM weather_raw
  UNION ALL
  SELECT DISTINCT 'landmark_raw', id, city, ingested_at FROM landmark_raw
)
SELECT table_name, city, CAST(ingested_at AS DATE) AS ingest_date, count(*) AS payloads,
       min(ingested_at) AS first_at, max(ingested_at) AS last_at
FROM b GROUP BY 1, 2, 3 HAVING count(*) > 1
