-- uses: partner_months
WITH ranked AS (
    SELECT *, rank() OVER board AS revenue_rank, dense_rank() OVER board AS revenue_level,
           cume_dist() OVER board AS top_fraction
    FROM partner_months
    WINDOW board AS (PARTITION BY month_start ORDER BY revenue DESC)
)
SELECT r.id_parceiro, strftime(r.month_start, '%Y-%m') AS month, r.revenue, r.revenue_rank, r.revenue_level,
       r.top_fraction, p.revenue_rank AS previous_rank, CAST(r.revenue - p.revenue AS DECIMAL(18, 2)) AS revenue_change
FROM ranked r LEFT JOIN ranked p ON p.id_parceiro = r.id_parceiro AND p.month_start = r.month_start - INTERVAL 1 MONTH
