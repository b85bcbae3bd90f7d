-- Source ids repeated within a trimmed city, with the kept row and the distinct trimmed names.
SELECT resturantid AS restaurant_source_id, trim(city, ' ') AS city, count(*) AS rows, max(id) AS kept_row_id,
       count(DISTINCT trim(restaurant_name, ' ')) AS distinct_names
FROM typed_restaurant_snapshot GROUP BY 1, 2 HAVING count(*) > 1
