-- Staged daily forecasts: trimmed city, one row per (city, date), latest ingestion then greatest id.
SELECT daily_id, city, daily_date, max_temp, min_temp, max_wind_speed, ingested_at FROM (
  SELECT id AS daily_id, trim(city, ' ') AS city, date AS daily_date, temp_max AS max_temp, temp_min AS min_temp,
         wind_speed_max AS max_wind_speed, ingested_at,
         row_number() OVER (PARTITION BY trim(city, ' '), date ORDER BY ingested_at DESC NULLS LAST, id DESC) AS rn
  FROM full_history_daily_forecasts
) WHERE rn = 1
