WITH sellers AS (
    SELECT DISTINCT id_pedido, id_parceiro FROM pedido WHERE id_pedido IS NOT NULL AND id_parceiro IS NOT NULL
),
links AS (
    SELECT DISTINCT a.id_parceiro AS src, b.id_parceiro AS dst
    FROM sellers a JOIN sellers b ON a.id_pedido = b.id_pedido AND a.id_parceiro <> b.id_parceiro
),
closed AS (
    SELECT a.src AS id_parceiro, count(*) AS n
    FROM links a JOIN links b ON a.src = b.src AND a.dst < b.dst JOIN links c ON c.src = a.dst AND c.dst = b.dst
    GROUP BY 1
)
SELECT *, n_triangles / nullif(degree * (degree - 1) / 2, 0) AS clustering
FROM (
    SELECT id_parceiro, (SELECT count(*) FROM links WHERE src = id_parceiro) AS degree, coalesce(n, 0) AS n_triangles
    FROM (SELECT DISTINCT id_parceiro FROM sellers) LEFT JOIN closed USING (id_parceiro)
)
