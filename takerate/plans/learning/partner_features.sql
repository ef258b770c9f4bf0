-- uses: orders_clean
WITH derived AS (
    SELECT id_parceiro, ln(count(*)) AS volume, ln(1 + greatest(avg(vr_total_pago), 0)) AS ticket,
           (SELECT max("partition") FROM orders_clean) - max("partition") AS idle,
           (max("partition") - min("partition")) / nullif(count(DISTINCT "partition") - 1, 0) AS known_spacing
    FROM orders_clean
    GROUP BY id_parceiro
)
SELECT id_parceiro,
       coalesce(volume / nullif(stddev_samp(volume) OVER (), 0), 0) AS volume,
       coalesce(ticket / nullif(stddev_samp(ticket) OVER (), 0), 0) AS ticket,
       coalesce(idle / nullif(stddev_samp(idle) OVER (), 0), 0) AS idle,
       coalesce(spacing / nullif(stddev_samp(spacing) OVER (), 0), 0) AS spacing,
       known_spacing IS NULL AS imputed
FROM (SELECT *, coalesce(known_spacing, avg(known_spacing) OVER (), 0) AS spacing FROM derived)
