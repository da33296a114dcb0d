-- Lines each checkout request buys: ticked cart lines, or the whole cart when no tick matches.
WITH r AS (SELECT checkout_id, min(user_id) AS user_id FROM checkout_selections GROUP BY checkout_id),
t AS (SELECT DISTINCT checkout_id, product_id FROM checkout_selections WHERE product_id IS NOT NULL),
l AS (SELECT r.checkout_id, r.user_id, c.id AS line_seq, c.product_id, c.quantity, p.price,
             t.product_id IS NOT NULL AS ticked
      FROM r JOIN cart_items c ON c.user_id = r.user_id
      LEFT JOIN products p ON p.id = c.product_id
      LEFT JOIN t ON t.checkout_id = r.checkout_id AND t.product_id = c.product_id),
a AS (SELECT checkout_id, bool_or(ticked) AS any_ticked FROM l GROUP BY checkout_id)
SELECT l.checkout_id, l.user_id, l.line_seq, l.product_id, l.quantity, l.price, NOT a.any_ticked AS whole_cart
FROM l JOIN a USING (checkout_id)
WHERE l.ticked OR NOT a.any_ticked
