WITH conformed AS (
  SELECT DISTINCT order_id, customer_name, mobile_model, quantity, price_per_unit, total_price, promotion_code,
         order_amount, tax, order_date, payment_status, shipping_status, payment_method, payment_provider,
         contact_number, delivery_address,
         CASE feed WHEN 'IN' THEN 'INDIA' WHEN 'US' THEN 'USA' WHEN 'FR' THEN 'FRANCE' END AS country
  FROM phone_orders WHERE feed IN ('IN', 'US', 'FR')
)
SELECT order_id, customer_name,
       NULLIF(split_part(mobile_model, '/', 1), '') AS mobile_brand,
       CASE WHEN len(string_split(mobile_model, '/')) >= 2 THEN string_split(mobile_model, '/')[2] END AS mobile_model,
       CASE WHEN len(string_split(mobile_model, '/')) >= 3 THEN string_split(mobile_model, '/')[3] END AS mobile_color,
       CASE WHEN len(string_split(mobile_model, '/')) >= 4 THEN string_split(mobile_model, '/')[4] END AS mobile_ram,
       CASE WHEN len(string_split(mobile_model, '/')) >= 5 THEN string_split(mobile_model, '/')[5] END AS mobile_memory,
       coalesce(promotion_code, 'NA') AS promotion_code, price_per_unit, total_price, order_amount, tax, quantity,
       order_date, payment_status, shipping_status, payment_method, payment_provider, contact_number,
       delivery_address, country, TIMESTAMP '2025-01-06 12:00:00' AS insert_dts
FROM conformed
