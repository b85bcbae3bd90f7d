-- Restaurant cities equal to no trimmed location city.
SELECT city, count(*) AS restaurants FROM staged_restaurants
WHERE city IS NOT NULL AND city <> '' AND city NOT IN (SELECT trim(city, ' ') FROM locations)
GROUP BY 1
