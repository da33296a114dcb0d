-- Units, revenue and distinct orders per product and day over completed orders.
SELECT i.product_id, CAST(o.order_date AS DATE) AS day, CAST(sum(i.quantity) AS BIGINT) AS units,
       CAST(sum(i.quantity * i.price_at_time_of_purchase) AS DECIMAL(20,2)) AS revenue,
       CAST(count(DISTINCT i.order_id) AS BIGINT) AS order_count
FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
WHERE lower(o.status) = 'completed'
GROUP BY i.product_id, CAST(o.order_date AS DATE)
