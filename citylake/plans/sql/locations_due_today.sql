-- Location and API pairs without a bronze row on the run day (2026-04-01).
SELECT 'open-meteo' AS api, l.city, l.lat, l.lon FROM locations l
WHERE NOT EXISTS (SELECT 1 FROM weather_raw b WHERE b.city = l.city AND CAST(b.ingested_at AS DATE) = DATE '2026-04-01')
UNION ALL
SELECT 'TomTom API', l.city, l.lat, l.lon FROM locations l
WHERE NOT EXISTS (SELECT 1 FROM landmark_raw b WHERE b.city = l.city AND CAST(b.ingested_at AS DATE) = DATE '2026-04-01')
