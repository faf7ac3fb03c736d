SELECT CAST(o_orderdate AS DATE) AS orderdate, sum(o_totalprice) AS total_price FROM orders GROUP BY 1
