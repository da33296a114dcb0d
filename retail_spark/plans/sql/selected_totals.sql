-- Per checkout request: amount of ticked cart lines, whether any and whether all are ticked.
WITH r AS (SELECT checkout_id, min(user_id) AS user_id FROM checkout_selections GROUP BY checkout_id),
t AS (SELECT DISTINCT checkout_id, product_id FROM checkout_selections WHERE product_id IS NOT NULL),
l AS (SELECT r.checkout_id, c.quantity, coalesce(p.price, 0) AS price, t.product_id IS NOT NULL AS ticked
      FROM r JOIN cart_items c ON c.user_id = r.user_id
      LEFT JOIN products p ON p.id = c.product_id
      LEFT JOIN t ON t.checkout_id = r.checkout_id AND t.product_id = c.product_id)
SELECT r.checkout_id, r.user_id,
       CAST(coalesce(sum(CASE WHEN l.ticked THEN l.price * l.quantity END), 0) AS DECIMAL(20,2)) AS selected_total,
       coalesce(bool_or(l.ticked), false) AS any_selected,
       coalesce(bool_and(l.ticked), false) AS all_selected
FROM r LEFT JOIN l ON l.checkout_id = r.checkout_id
GROUP BY r.checkout_id, r.user_id
