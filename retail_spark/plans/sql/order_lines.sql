-- Flat lines at purchase-time price; an order without lines keeps one all-null line.
SELECT o.order_id, o.user_id, o.order_date, o.total_amount, o.status,
       i.item_id, i.product_id, p.product_name, i.quantity, i.price_at_time_of_purchase AS price
FROM shop_orders o
LEFT JOIN order_items i ON i.order_id = o.order_id
LEFT JOIN products p ON p.id = i.product_id
