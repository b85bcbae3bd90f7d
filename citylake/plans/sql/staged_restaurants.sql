-- Staged restaurants: trimmed text, the last snapshot row per (source id, city).
WITH t AS (
  SELECT id AS restaurant_row_id, resturantid AS restaurant_source_id,
    trim(restaurant_name, ' ') AS restaurant_name, trim(category, ' ') AS category,
    trim(city, ' ') AS city, trim(area, ' ') AS area, longitude, latitude, ingested_at
  FROM typed_restaurant_snapshot
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY restaurant_source_id, city ORDER BY restaurant_row_id DESC) AS rn FROM t
) WHERE rn = 1
