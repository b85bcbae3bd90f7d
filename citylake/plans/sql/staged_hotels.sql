-- Staged hotels: cleaned text, parsed prices, weighted score and rank over all listings,
-- then one listing per (lower name, latitude, longitude), the greatest hotel id.
WITH p AS (
  SELECT *,
    regexp_replace(rate_per_night_lowest, '[^0-9.]', '', 'g') AS r_final,
    regexp_replace(rate_per_night_before_taxes_and_fees, '[^0-9.]', '', 'g') AS r_base
  FROM typed_hotel_snapshot
), l AS (
  SELECT id AS hotel_id, trim(type, ' ') AS type, trim(name, ' ') AS hotel_name,
    coalesce(link, 'unknown') AS link_for_the_hotel, latitude, longitude,
    coalesce(check_in_time, 'unknown') AS check_in_time, coalesce(check_out_time, 'unknown') AS check_out_time,
    coalesce(TRY_CAST(reviews AS DOUBLE) * overall_rating, 0.0) AS weighted_score,
    coalesce(trim(replace(amenities, ',', '-'), ' '), 'unknown') AS amenities,
    coalesce(trim(replace(excluded_amenities, ',', '-'), ' '), 'unknown') AS excluded_amenities,
    trim(split_part(nearby_places, ':', 1), ' ') AS nearby_places,
    coalesce(CASE WHEN regexp_full_match(r_final, '[0-9]*[.]?[0-9]*') AND regexp_matches(r_final, '[0-9]')
                  THEN TRY_CAST(r_final AS DOUBLE) END, 0.0) AS final_price,
    coalesce(CASE WHEN regexp_full_match(r_base, '[0-9]*[.]?[0-9]*') AND regexp_matches(r_base, '[0-9]')
                  THEN TRY_CAST(r_base AS DOUBLE) END, 0.0) AS base_price,
    ingested_at
  FROM p
), ranked AS (
  SELECT *, final_price - base_price AS total_taxes,
         row_number() OVER (ORDER BY weighted_score DESC, hotel_id ASC) AS recommended_rank
  FROM l
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY lower(hotel_name), latitude, longitude ORDER BY hotel_id DESC) AS rn
  FROM ranked
) WHERE rn = 1
