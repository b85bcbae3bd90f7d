-- Days of the span (2026-01-01 to 2026-03-31) without a stored payload, per location and API.
WITH days AS (SELECT CAST(d AS DATE) AS missing_date FROM range(DATE '2026-01-01', DATE '2026-04-01', INTERVAL 1 DAY) t(d)),
grid AS (SELECT a.api, l.city, d.missing_date FROM locations l, days d, (VALUES ('open-meteo'), ('TomTom API')) a(api)),
seen AS (
  SELECT DISTINCT 'open-meteo' AS api, city, CAST(ingested_at AS DATE) AS d FROM weather_raw
  UNION ALL
  SELECT DISTINCT 'TomTom API', city, CAST(ingested_at AS DATE) FROM landmark_raw
)
SELECT g.api, g.city, g.missing_date FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.api = g.api AND s.city = g.city AND s.d = g.missing_date)
