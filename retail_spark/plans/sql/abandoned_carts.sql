-- Saved carts whose owner placed no order in the seven days from their last cart command.
WITH last AS (SELECT user_id, max(ts) AS last_command FROM cart_events GROUP BY user_id)
SELECT l.user_id, l.last_command, count(*) AS line_count,
       CAST(coalesce(sum(c.quantity * p.price), 0) AS DECIMAL(20,2)) AS cart_value
FROM last l JOIN cart_items c ON c.user_id = l.user_id LEFT JOIN products p ON p.id = c.product_id
WHERE l.last_command + INTERVAL 7 DAY <= (SELECT max(ts) FROM cart_events)
  AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.user_id = l.user_id
                  AND o.order_date BETWEEN l.last_command AND l.last_command + INTERVAL 7 DAY)
GROUP BY l.user_id, l.last_command
