-- uses: copurchase_edges
SELECT *, count(*) OVER (PARTITION BY src) AS degree
FROM (
    SELECT id_a AS src, id_b AS dst, n_orders FROM copurchase_edges
    UNION ALL SELECT id_b, id_a, n_orders FROM copurchase_edges
)
