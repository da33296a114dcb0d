-- Per account: orders of any status, completed spend and latest order date.
SELECT u.id AS user_id, CAST(count(o.order_id) AS BIGINT) AS order_count,
       CAST(coalesce(sum(CASE WHEN lower(o.status) = 'completed' THEN o.total_amount END), 0) AS DECIMAL(20,2)) AS completed_spend,
       max(o.order_date) AS last_order_date
FROM shop_users u LEFT JOIN shop_orders o ON o.user_id = u.id
GROUP BY u.id
