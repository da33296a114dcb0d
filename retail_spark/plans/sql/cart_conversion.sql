-- Per product: shoppers who tried to add it to their cart at least a week before the latest
-- order, and those of them who completed an order with it within seven days of an add.
WITH adds AS (
  SELECT DISTINCT user_id, product_id, ts FROM cart_events
  WHERE action = 'add' AND product_id IS NOT NULL
    AND ts + INTERVAL 7 DAY <= (SELECT max(order_date) FROM shop_orders)),
bought AS (
  SELECT DISTINCT o.user_id, i.product_id, o.order_date
  FROM shop_orders o JOIN order_items i USING (order_id) WHERE lower(o.status) = 'completed'),
shoppers AS (
  SELECT a.product_id, a.user_id, bool_or(b.order_date IS NOT NULL) AS has_bought
  FROM adds a LEFT JOIN bought b ON b.user_id = a.user_id AND b.product_id = a.product_id
       AND b.order_date BETWEEN a.ts AND a.ts + INTERVAL 7 DAY
  GROUP BY ALL)
SELECT product_id, count(*) AS shoppers, count_if(has_bought) AS buyers,
       count_if(has_bought) / count(*) AS conversion
FROM shoppers GROUP BY product_id
