-- uses: orders_clean
SELECT month, count(*) AS n, min(vr_total_pago) AS minimum, max(vr_total_pago) AS maximum, avg(x) AS mean,
       stddev_samp(x) AS std_dev,
       CASE WHEN min(x) < max(x) THEN avg(d ** 3) / avg(d ** 2) ** 1.5 END AS skew,
       CASE WHEN min(x) < max(x) THEN avg(d ** 4) / avg(d ** 2) ** 2 - 3 END AS excess_kurtosis,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75
FROM (
    SELECT *, x - avg(x) OVER (PARTITION BY month) AS d
    FROM (SELECT *, strftime("partition", '%Y-%m') AS month, CAST(vr_total_pago AS DOUBLE) AS x FROM orders_clean)
)
GROUP BY month
