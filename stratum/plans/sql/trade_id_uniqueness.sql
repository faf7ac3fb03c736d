SELECT trade_id AS unique_field, count(*) AS n_records FROM trade_book WHERE trade_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
