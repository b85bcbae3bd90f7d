-- Per (city, date) over every usable payload: forecasts, first and last maximum, spread.
WITH b AS (SELECT DISTINCT id, city, ingested_at, raw_data FROM weather_raw),
v AS (
  SELECT id, city, ingested_at, json_extract(raw_data, '$.daily') AS d
  FROM b WHERE json_valid(raw_data) AND json_type(raw_data) = 'OBJECT'
), ok AS (
  SELECT * FROM v
  WHERE json_type(d, '$.time') = 'ARRAY'
    AND json_type(d, '$.temperature_2m_max') = 'ARRAY' AND json_type(d, '$.temperature_2m_min') = 'ARRAY'
    AND json_type(d, '$.wind_speed_10m_max') = 'ARRAY' AND json_type(d, '$.weather_code') = 'ARRAY'
    AND json_array_length(d, '$.temperature_2m_max') >= json_array_length(d, '$.time')
    AND json_array_length(d, '$.temperature_2m_min') >= json_array_length(d, '$.time')
    AND json_array_length(d, '$.wind_speed_10m_max') >= json_array_length(d, '$.time')
    AND json_array_length(d, '$.weather_code') >= json_array_length(d, '$.time')
), idx AS (
  SELECT id, city, ingested_at, d, unnest(range(CAST(json_array_length(d, '$.time') AS BIGINT))) AS i FROM ok
), r AS (
  SELECT id, city, ingested_at,
    CAST(json_extract_string(d, '$.time[' || i || ']') AS DATE) AS date,
    TRY_CAST(json_extract_string(d, '$.temperature_2m_max[' || i || ']') AS DOUBLE) AS temp_max
  FROM idx
)
SELECT city, date, count(*) AS forecasts,
  arg_min(temp_max, (ingested_at, id)) AS first_max,
  arg_max(temp_max, (ingested_at, id)) AS last_max,
  max(temp_max) - min(temp_max) AS spread
FROM r GROUP BY 1, 2
