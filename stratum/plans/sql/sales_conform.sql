SELECT order_id, customer_name, mobile_model, quantity, price_per_unit, total_price, promotion_code, order_amount,
       tax, order_date, payment_status, shipping_status, payment_method, payment_provider, contact_number,
       delivery_address, CASE feed WHEN 'IN' THEN 'INDIA' WHEN 'US' THEN 'USA' WHEN 'FR' THEN 'FRANCE' END AS country
FROM phone_orders WHERE feed IN ('IN', 'US', 'FR')
