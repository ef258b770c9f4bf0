-- uses: monthly_commission_documented
WITH payers AS (
    SELECT commission_month_reference AS month, partner_commission_with_bonus AS paid,
           sum(paid) OVER (PARTITION BY month) AS total,
           sum(paid) OVER (PARTITION BY month ORDER BY paid, id_parceiro) AS paid_up_to
    FROM monthly_commission_documented
    WHERE partner_commission_with_bonus > 0
)
SELECT month, count(*) AS n_partners, CAST(total AS DECIMAL(18, 2)) AS payable, max(paid / total) AS largest_share,
       count(*) FILTER (paid_up_to * 5 > total) AS n_core_partners, sum(pow(paid / total, 2)) AS herfindahl,
       1 - avg((2 * paid_up_to - paid) / total) AS gini
FROM payers
GROUP BY month, total
