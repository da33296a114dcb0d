-- Rows breaking a primary key, the saved-cart unique pair, a required column or a foreign key.
SELECT 'shop_orders' AS table_name, 'pk' AS rule, order_id AS row_id, 'order_id' AS detail FROM shop_orders GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'order_items', 'pk', item_id, 'item_id' FROM order_items GROUP BY item_id HAVING count(*) > 1
UNION ALL SELECT 'cart_items', 'pk', id, 'id' FROM cart_items GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'products', 'pk', id, 'id' FROM products GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'shop_users', 'pk', id, 'id' FROM shop_users GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'cart_items', 'unique_cart', c.id, 'user_id,product_id' FROM cart_items c
  WHERE (SELECT count(*) FROM cart_items d WHERE d.user_id = c.user_id AND d.product_id = c.product_id) > 1
UNION ALL SELECT 'shop_orders', 'not_null', order_id, 'order_date' FROM shop_orders WHERE order_date IS NULL
UNION ALL SELECT 'shop_orders', 'not_null', order_id, 'total_amount' FROM shop_orders WHERE total_amount IS NULL
UNION ALL SELECT 'shop_orders', 'not_null', order_id, 'status' FROM shop_orders WHERE status IS NULL
UNION ALL SELECT 'order_items', 'not_null', item_id, 'item_id' FROM order_items WHERE item_id IS NULL
UNION ALL SELECT 'order_items', 'not_null', item_id, 'order_id' FROM order_items WHERE order_id IS NULL
UNION ALL SELECT 'order_items', 'not_null', item_id, 'product_id' FROM order_items WHERE product_id IS NULL
UNION ALL SELECT 'order_items', 'not_null', item_id, 'quantity' FROM order_items WHERE quantity IS NULL
UNION ALL SELECT 'order_items', 'not_null', item_id, 'price_at_time_of_purchase' FROM order_items WHERE price_at_time_of_purchase IS NULL
UNION ALL SELECT 'cart_items', 'not_null', id, 'id' FROM cart_items WHERE id IS NULL
UNION ALL SELECT 'cart_items', 'not_null', id, 'user_id' FROM cart_items WHERE user_id IS NULL
UNION ALL SELECT 'cart_items', 'not_null', id, 'product_id' FROM cart_items WHERE product_id IS NULL
UNION ALL SELECT 'cart_items', 'not_null', id, 'quantity' FROM cart_items WHERE quantity IS NULL
UNION ALL SELECT 'order_items', 'fk', item_id, 'order_id' FROM order_items i
  WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
UNION ALL SELECT 'order_items', 'fk', item_id, 'product_id' FROM order_items i
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = i.product_id)
UNION ALL SELECT 'cart_items', 'fk', id, 'user_id' FROM cart_items c
  WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.id = c.user_id)
UNION ALL SELECT 'cart_items', 'fk', id, 'product_id' FROM cart_items c
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = c.product_id)
