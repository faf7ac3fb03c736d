SELECT order_id, customer_name, mobile_model, quantity, price_per_unit, total_price, promotion_code, order_amount,
       tax, order_date, payment_status, shipping_status, payment_method, payment_provider,
       '##-###-###-' || substr(contact_number, 12, 4) AS contact_number, delivery_address, feed, loaded_at
FROM phone_orders
