-- uses: parsed_orders
SELECT * FROM parsed_orders WHERE COLUMNS(*) IS NOT NULL
