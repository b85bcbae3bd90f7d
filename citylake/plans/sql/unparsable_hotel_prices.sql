-- Hotel price texts whose digits and dots do not form a number.
WITH cells AS (
  SELECT line_no, source_file, k AS column_name, v AS value
  FROM hotel_csv, LATERAL (VALUES
    ('rate_per_night_lowest', rate_per_night_lowest),
    ('rate_per_night_before_taxes_and_fees', rate_per_night_before_taxes_and_fees),
    ('total_rate_lowest', total_rate_lowest),
    ('total_rate_before_taxes_and_fees', total_rate_before_taxes_and_fees)) x(k, v)
), ids AS (SELECT source_file, line_no, row_number() OVER (ORDER BY source_file, line_no) AS hotel_id FROM hotel_csv)
SELECT i.hotel_id, c.column_name, c.value FROM cells c JOIN ids i USING (source_file, line_no)
WHERE c.value IS NOT NULL
  AND c.value NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                      '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
  AND NOT (regexp_full_match(regexp_replace(c.value, '[^0-9.]', '', 'g'), '[0-9]*[.]?[0-9]*')
           AND regexp_matches(regexp_replace(c.value, '[^0-9.]', '', 'g'), '[0-9]'))
