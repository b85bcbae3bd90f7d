-- Attempts, successes and success rate per API and hour.
WITH a AS (SELECT DISTINCT attempt_id, api, requested_at, status FROM api_responses)
SELECT api, date_trunc('hour', requested_at) AS hour, count(*) AS attempts,
       count(*) FILTER (WHERE status = 200) AS successes,
       (count(*) FILTER (WHERE status = 200))::DOUBLE / count(*) AS success_rate
FROM a GROUP BY 1, 2
