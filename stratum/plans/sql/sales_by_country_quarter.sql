SELECT country, CAST(year(CAST(order_date AS DATE)) AS INTEGER) AS year,
       'Q' || CAST(quarter(CAST(order_date AS DATE)) AS VARCHAR) AS quarter,
       CAST(sum(CAST(quantity AS BIGINT)) AS BIGINT) AS total_sales_volume,
       CAST(sum(CAST(total_price AS DECIMAL(28, 6))) AS DOUBLE) AS total_sales_amount
FROM ({sales_global}) g GROUP BY 1, 2, 3
