-- Each request with the fifteen even seconds up to it, and its age in seconds at each.
-- uses: access_log_parse
SELECT *, ts - to_seconds(age) AS window_start
FROM (SELECT *, unnest(range(second(ts) % 2, 30, 2)) AS age FROM access_log_parse)
