SELECT time_bucket(INTERVAL 10 MINUTES, requested_at) AS window_start, count(*) AS n_calls,
       count(*) FILTER (attempt > 1) AS n_retries, count(*) FILTER (status >= 400) AS n_http_errors,
       count(*) FILTER (status IS NULL) AS n_timeouts, avg(elapsed_ms) AS mean_ms, max(elapsed_ms) AS max_ms
FROM (SELECT DISTINCT * FROM api_responses)
GROUP BY ALL
