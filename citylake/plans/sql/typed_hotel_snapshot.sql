-- Hotel CSV rows typed: NA tokens to NULL, four plain-decimal fields to double, ids in file order.
WITH cells AS (
  SELECT source_file, line_no, k,
    CASE WHEN v IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE v END AS v
  FROM hotel_csv, LATERAL (VALUES
    ('type', type), ('name', name), ('link', link), ('latitude', latitude), ('longitude', longitude),
    ('check_in_time', check_in_time), ('check_out_time', check_out_time), ('overall_rating', overall_rating),
    ('reviews', reviews), ('location_rating', location_rating), ('amenities', amenities),
    ('excluded_amenities', excluded_amenities), ('essential_info', essential_info),
    ('nearby_places', nearby_places), ('ratings_breakdown', ratings_breakdown),
    ('reviews_breakdown', reviews_breakdown), ('rate_per_night_lowest', rate_per_night_lowest),
    ('rate_per_night_before_taxes_and_fees', rate_per_night_before_taxes_and_fees),
    ('total_rate_lowest', total_rate_lowest),
    ('total_rate_before_taxes_and_fees', total_rate_before_taxes_and_fees)) x(k, v)
), w AS (
  SELECT source_file, line_no,
    max(v) FILTER (WHERE k = 'type') AS type, max(v) FILTER (WHERE k = 'name') AS name,
    max(v) FILTER (WHERE k = 'link') AS link, max(v) FILTER (WHERE k = 'latitude') AS latitude,
    max(v) FILTER (WHERE k = 'longitude') AS longitude, max(v) FILTER (WHERE k = 'check_in_time') AS check_in_time,
    max(v) FILTER (WHERE k = 'check_out_time') AS check_out_time,
    max(v) FILTER (WHERE k = 'overall_rating') AS overall_rating, max(v) FILTER (WHERE k = 'reviews') AS reviews,
    max(v) FILTER (WHERE k = 'location_rating') AS location_rating,
    max(v) FILTER (WHERE k = 'amenities') AS amenities,
    max(v) FILTER (WHERE k = 'excluded_amenities') AS excluded_amenities,
    max(v) FILTER (WHERE k = 'essential_info') AS essential_info,
    max(v) FILTER (WHERE k = 'nearby_places') AS nearby_places,
    max(v) FILTER (WHERE k = 'ratings_breakdown') AS ratings_breakdown,
    max(v) FILTER (WHERE k = 'reviews_breakdown') AS reviews_breakdown,
    max(v) FILTER (WHERE k = 'rate_per_night_lowest') AS rate_per_night_lowest,
    max(v) FILTER (WHERE k = 'rate_per_night_before_taxes_and_fees') AS rate_per_night_before_taxes_and_fees,
    max(v) FILTER (WHERE k = 'total_rate_lowest') AS total_rate_lowest,
    max(v) FILTER (WHERE k = 'total_rate_before_taxes_and_fees') AS total_rate_before_taxes_and_fees
  FROM cells GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY source_file, line_no) AS id, type, name, link,
  CASE WHEN regexp_full_match(trim(latitude, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(latitude, ' ') AS DOUBLE) END AS latitude,
  CASE WHEN regexp_full_match(trim(longitude, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(longitude, ' ') AS DOUBLE) END AS longitude,
  check_in_time, check_out_time,
  CASE WHEN regexp_full_match(trim(overall_rating, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(overall_rating, ' ') AS DOUBLE) END AS overall_rating,
  reviews,
  CASE WHEN regexp_full_match(trim(location_rating, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(location_rating, ' ') AS DOUBLE) END AS location_rating,
  amenities, excluded_amenities, essential_info, nearby_places, ratings_breakdown, reviews_breakdown,
  rate_per_night_lowest, rate_per_night_before_taxes_and_fees, total_rate_lowest, total_rate_before_taxes_and_fees,
  TIMESTAMP '2026-04-01 12:00:00' AS ingested_at
FROM w
