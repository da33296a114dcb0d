-- Saved carts after absolute-quantity changes: the highest seq per pair wins; <= 0 deletes,
-- a positive value updates every row of the pair or inserts id max(id) + seq for known users and products.
WITH c AS (SELECT user_id, product_id, arg_max(quantity, seq) AS q, max(seq) AS seq
           FROM cart_events WHERE action = 'add' AND product_id IS NOT NULL AND quantity IS NOT NULL
           GROUP BY user_id, product_id)
SELECT i.id, i.user_id, i.product_id, coalesce(c.q, i.quantity) AS quantity
FROM cart_items i LEFT JOIN c USING (user_id, product_id)
WHERE c.q IS NULL OR c.q > 0
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM cart_items) + c.seq, c.user_id, c.product_id, c.q
FROM c
WHERE c.q > 0
  AND NOT EXISTS (SELECT 1 FROM cart_items i WHERE i.user_id = c.user_id AND i.product_id = c.product_id)
  AND EXISTS (SELECT 1 FROM shop_users u WHERE u.id = c.user_id)
  AND EXISTS (SELECT 1 FROM products p WHERE p.id = c.product_id)
