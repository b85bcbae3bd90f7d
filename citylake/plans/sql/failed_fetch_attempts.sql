-- Fetch attempts that did not succeed, each attempt once.
SELECT DISTINCT attempt_id, api, city, requested_at, status
FROM api_responses
WHERE status <> 200
