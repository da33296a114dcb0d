-- Orders whose stored total differs from the exact sum of their lines.
WITH l AS (SELECT order_id, sum(quantity * price_at_time_of_purchase) AS s, count(*) AS n
           FROM order_items GROUP BY order_id)
SELECT o.order_id, o.total_amount, CAST(coalesce(l.s, 0) AS DECIMAL(20,2)) AS lines_total,
       CAST(coalesce(l.n, 0) AS BIGINT) AS line_count,
       CAST(o.total_amount - coalesce(l.s, 0) AS DECIMAL(21,2)) AS difference
FROM shop_orders o LEFT JOIN l ON l.order_id = o.order_id
WHERE o.total_amount <> coalesce(l.s, 0)
