-- uses: distinct_events
SELECT p.event_id, p.user_id, p.ts,
       first(e.event_id ORDER BY e.ts DESC, e.event_id) FILTER (e.event_type = 'view') AS view_id,
       max(e.ts) FILTER (e.event_type = 'view') AS view_ts,
       count(*) FILTER (e.event_type = 'error' AND e.ts >= p.ts - INTERVAL 1 HOUR) AS n_errors
FROM distinct_events p JOIN distinct_events e ON e.user_id = p.user_id AND e.ts <= p.ts
WHERE p.event_type = 'purchase'
GROUP BY ALL
