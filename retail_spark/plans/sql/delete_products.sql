-- Catalog after delete forms: products never ordered and named by a delete leave.
SELECT id, product_name, quantity, price, image FROM products p
WHERE NOT EXISTS (SELECT 1 FROM product_changes c
                  WHERE c.action = 'delete' AND c.id = p.id
                    AND NOT EXISTS (SELECT 1 FROM order_items i WHERE i.product_id = c.id))
