-- The 10 best-selling products of each month by revenue over completed orders (ties: lower product id).
WITH per AS (
  SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, i.product_id,
         CAST(sum(i.quantity) AS BIGINT) AS units,
         CAST(sum(i.quantity * i.price_at_time_of_purchase) AS DECIMAL(20,2)) AS revenue,
         CAST(count(DISTINCT i.order_id) AS BIGINT) AS orders
  FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
  WHERE lower(o.status) = 'completed'
  GROUP BY 1, 2),
ranked AS (
  SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
         product_id, units, revenue, orders
  FROM per)
SELECT * FROM ranked WHERE rank <= 10
