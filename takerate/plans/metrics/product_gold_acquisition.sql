-- uses: acquisitions, item_attribution
SELECT id_produto, count(*) AS n_acquired, count(*) FILTER (is_gold) AS n_gold,
       avg(CAST(is_gold AS INTEGER)) AS gold_share, count(*) FILTER (is_gold AND returned) AS n_gold_returned
FROM acquisitions
JOIN (SELECT DISTINCT id_pedido, id_parceiro, id_produto FROM item_attribution) USING (id_pedido, id_parceiro)
GROUP BY id_produto
