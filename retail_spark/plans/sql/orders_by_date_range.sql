-- Orders from 2025-03-01 00:00:00 through 2025-03-31 12:00:00, both inclusive.
SELECT order_id, user_id, order_date, total_amount, status
FROM shop_orders
WHERE order_date >= TIMESTAMP '2025-03-01 00:00:00'
  AND order_date <= TIMESTAMP '2025-03-31 12:00:00'
