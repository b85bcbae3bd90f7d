-- Bronze ids stored on more than one row.
SELECT 'weather_raw' AS table_name, id, count(*) AS copies, min(city) AS city, min(ingested_at) AS ingested_at
FROM weather_raw GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'landmark_raw', id, count(*), min(city), min(ingested_at)
FROM landmark_raw GROUP BY id HAVING count(*) > 1
