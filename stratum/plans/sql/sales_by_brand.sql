SELECT mobile_brand, mobile_model, CAST(sum(CAST(total_price AS DECIMAL(28, 6))) AS DOUBLE) AS total_sales_amount
FROM ({sales_global}) g GROUP BY 1, 2
