-- uses: distinct_events
SELECT v.user_id, v.event_id AS view_id, v.ts AS view_ts, p.ts IS NOT NULL AS converted, p.event_id AS purchase_id,
       p.ts AS purchase_ts
FROM distinct_events v
LEFT JOIN (FROM distinct_events WHERE event_type = 'purchase') p
    ON p.user_id = v.user_id AND p.ts BETWEEN v.ts AND v.ts + INTERVAL 1 HOUR
WHERE v.event_type = 'view'
  AND v.ts + INTERVAL 1 HOUR < (SELECT max(ts) FROM distinct_events WHERE event_type IN ('view', 'purchase'))
QUALIFY row_number() OVER (PARTITION BY v.user_id, v.event_id, v.ts ORDER BY p.ts, p.event_id) = 1
