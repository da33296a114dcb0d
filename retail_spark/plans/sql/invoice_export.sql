-- Invoice lines of orders whose user is a known account.
SELECT i.order_id, i.item_id, o.user_id, u.username, u.email, u.address, u.contact,
       CASE WHEN p.product_name IS NULL OR p.product_name = '' THEN '#' || CAST(i.product_id AS VARCHAR)
            ELSE p.product_name END AS product_label,
       i.quantity, i.price_at_time_of_purchase AS price,
       CAST(i.quantity * i.price_at_time_of_purchase AS DECIMAL(20,2)) AS subtotal,
       o.total_amount
FROM order_items i
JOIN shop_orders o ON o.order_id = i.order_id
JOIN shop_users u ON u.id = o.user_id
LEFT JOIN products p ON p.id = i.product_id
