SELECT sum(l_quantity) AS sum_qty, sum(l_extendedprice) AS sum_base_price, avg(l_quantity) AS avg_qty,
       avg(l_extendedprice) AS avg_price, count(*) AS count_order
FROM lineitem WHERE l_shipdate >= TIMESTAMP '2001-11-01 00:00:00' - INTERVAL 90 DAY
