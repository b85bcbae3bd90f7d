-- Each city's staged forecast for the run date (2026-04-01).
SELECT city, max_temp, min_temp, max_wind_speed, ingested_at AS issued_at
FROM staged_daily_forecasts WHERE daily_date = DATE '2026-04-01'
