-- uses: monthly_commission_documented
SELECT * FROM monthly_commission_documented
