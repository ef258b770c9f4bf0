-- uses: product_neighbours
WITH RECURSIVE links AS (
    SELECT src, first(dst ORDER BY n_orders DESC, dst DESC) AS dst FROM product_neighbours GROUP BY src
),
walks (id_from, id_to, visited) AS (
    SELECT src, dst, [dst] FROM links
    UNION ALL
    SELECT id_from, dst, list_append(visited, dst)
    FROM walks JOIN links ON src = id_to
    WHERE NOT list_contains(visited, dst)
)
SELECT id_from, id_to, CAST(len(visited) AS INTEGER) AS hops FROM walks
