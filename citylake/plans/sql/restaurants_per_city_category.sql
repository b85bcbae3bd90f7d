-- Staged restaurants per city and category.
SELECT city, category, count(*) AS restaurants FROM staged_restaurants GROUP BY 1, 2
