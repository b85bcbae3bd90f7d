-- Restaurant CSV rows typed: NA tokens to NULL, digit ids to long, plain decimals to double.
WITH na AS (
  SELECT source_file, line_no,
    CASE WHEN v.t IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                      '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE v.t END AS t,
    v.k
  FROM restaurant_csv,
  LATERAL (VALUES ('restaurant_id', restaurant_id), ('restaurant_name', restaurant_name), ('category', category),
                  ('city', city), ('area', area), ('longitude', longitude), ('latitude', latitude)) v(k, t)
), w AS (
  SELECT source_file, line_no,
    max(t) FILTER (WHERE k = 'restaurant_id') AS restaurant_id,
    max(t) FILTER (WHERE k = 'restaurant_name') AS restaurant_name,
    max(t) FILTER (WHERE k = 'category') AS category,
    max(t) FILTER (WHERE k = 'city') AS city,
    max(t) FILTER (WHERE k = 'area') AS area,
    max(t) FILTER (WHERE k = 'longitude') AS longitude,
    max(t) FILTER (WHERE k = 'latitude') AS latitude
  FROM na GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY source_file, line_no) AS id,
  CASE WHEN regexp_full_match(trim(restaurant_id, ' '), '[0-9]+') THEN TRY_CAST(trim(restaurant_id, ' ') AS BIGINT) END AS resturantid,
  restaurant_name, category, city, area,
  CASE WHEN regexp_full_match(trim(longitude, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(longitude, ' ') AS DOUBLE) END AS longitude,
  CASE WHEN regexp_full_match(trim(latitude, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(latitude, ' ') AS DOUBLE) END AS latitude,
  TIMESTAMP '2026-04-01 12:00:00' AS ingested_at
FROM w
