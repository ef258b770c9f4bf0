-- uses: acquisitions
SELECT id_parceiro, strftime("partition", '%Y-%m') AS month, count(*) AS n_acquired,
       count(*) FILTER (is_gold) AS n_gold, avg(CAST(is_gold AS INTEGER)) AS gold_share
FROM acquisitions
GROUP BY ALL
