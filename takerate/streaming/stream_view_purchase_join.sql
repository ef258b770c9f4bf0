-- uses: distinct_events
SELECT v.user_id, v.event_id AS view_id, v.ts AS view_ts, p.event_id AS purchase_id, p.ts AS purchase_ts
FROM distinct_events v JOIN distinct_events p ON p.user_id = v.user_id AND p.ts BETWEEN v.ts AND v.ts + INTERVAL 1 HOUR
WHERE v.event_type = 'view' AND p.event_type = 'purchase'
