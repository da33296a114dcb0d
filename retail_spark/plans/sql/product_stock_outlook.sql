-- Per catalog product: stock, units in saved carts, units of completed orders in the 30 days up to
-- the latest order date, and whether saved plus recent units exceed stock.
WITH recent AS (
  SELECT order_id FROM shop_orders
  WHERE lower(status) = 'completed'
    AND order_date > (SELECT max(order_date) FROM shop_orders) - INTERVAL 30 DAYS),
sold AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units FROM order_items
  WHERE order_id IN (SELECT order_id FROM recent) GROUP BY product_id),
held AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units FROM cart_items GROUP BY product_id)
SELECT p.id AS product_id, p.product_name, p.quantity AS stock,
       coalesce(h.units, CAST(0 AS BIGINT)) AS saved_units,
       coalesce(s.units, CAST(0 AS BIGINT)) AS recent_units_sold,
       coalesce(h.units, 0) + coalesce(s.units, 0) > coalesce(p.quantity, 0) AS sells_out
FROM products p LEFT JOIN held h ON h.product_id = p.id LEFT JOIN sold s ON s.product_id = p.id
