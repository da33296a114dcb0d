-- The five products sharing most completed orders with each product.
WITH baskets AS (
  SELECT DISTINCT order_id, product_id FROM order_items
  WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM shop_orders WHERE lower(status) = 'completed')),
pairs AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, companion_id) AS INTEGER) AS position
  FROM pairs)
SELECT product_id, companion_id, position, orders_together,
       orders_together / (SELECT count(*) FROM baskets b WHERE b.product_id = r.product_id) AS share
FROM ranked r WHERE position <= 5
