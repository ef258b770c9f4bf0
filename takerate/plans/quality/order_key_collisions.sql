SELECT concat(id_pedido, id_produto, id_parceiro) AS order_unique_id, count(*) AS n_triples,
       list_sort(list(concat_ws('|', id_pedido, id_produto, id_parceiro))) AS triples
FROM (SELECT DISTINCT id_pedido, id_produto, id_parceiro FROM pedido JOIN item_pedido USING (id_pedido))
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
