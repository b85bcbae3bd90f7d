-- Silver daily rows over every stored payload (no lookback): usable payloads only,
-- one row per (city, date) from the greatest bronze id, ids in (bronze id, index) order.
WITH b AS (
  SELECT DISTINCT id, city, ingested_at, raw_data FROM weather_raw
), v AS (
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
  SELECT id AS bronze_id, city, ingested_at, i,
    CAST(json_extract_string(d, '$.time[' || i || ']') AS DATE) AS date,
    TRY_CAST(json_extract_string(d, '$.temperature_2m_max[' || i || ']') AS DOUBLE) AS temp_max,
    TRY_CAST(json_extract_string(d, '$.temperature_2m_min[' || i || ']') AS DOUBLE) AS temp_min,
    TRY_CAST(json_extract_string(d, '$.wind_speed_10m_max[' || i || ']') AS DOUBLE) AS wind_speed_max,
    CAST(trunc(TRY_CAST(json_extract_string(d, '$.weather_code[' || i || ']') AS DOUBLE)) AS INTEGER) AS weather_code
  FROM idx
), last AS (
  SELECT *, row_number() OVER (PARTITION BY city, date ORDER BY bronze_id DESC, i DESC) AS rn FROM r
)
SELECT row_number() OVER (ORDER BY bronze_id, i) AS id, city, date, temp_max, temp_min, wind_speed_max,
       weather_code, ingested_at
FROM last WHERE rn = 1
