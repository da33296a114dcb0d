-- Orders whose status equals 'cancelled' ignoring letter case; white space counts.
SELECT order_id, user_id, order_date, total_amount, status
FROM shop_orders
WHERE lower(status) = lower('cancelled')
