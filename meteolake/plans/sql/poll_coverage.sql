WITH r AS (
  SELECT DISTINCT ON (response_id) * FROM api_responses
), a AS (
  SELECT target_id, count(*) AS responses, count(*) FILTER (WHERE status_code = 200) AS succeeded,
         max(fetched_at) FILTER (WHERE status_code = 200) AS last_success
  FROM r GROUP BY target_id
)
SELECT t.target_id, t.city_query, t.enabled, coalesce(a.responses, 0) AS responses, coalesce(a.succeeded, 0) AS succeeded,
       coalesce(a.responses, 0) - coalesce(a.succeeded, 0) AS failed, a.last_success
FROM poll_targets t LEFT JOIN a ON t.target_id = a.target_id
