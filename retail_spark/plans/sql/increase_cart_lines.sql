-- Saved lines (lowest id per pair) after plus-one commands: max(q, min(q + n, stock)).
WITH s AS (SELECT user_id, product_id, arg_min(quantity, id) AS quantity FROM cart_items GROUP BY user_id, product_id),
n AS (SELECT user_id, product_id, count(DISTINCT seq) AS n FROM cart_events
      WHERE action = 'increase' AND product_id IS NOT NULL GROUP BY user_id, product_id)
SELECT s.user_id, s.product_id,
       CAST(CASE WHEN n.n IS NOT NULL AND p.id IS NOT NULL
                 THEN greatest(s.quantity, least(s.quantity + n.n, p.quantity)) ELSE s.quantity END AS INTEGER) AS quantity
FROM s LEFT JOIN n USING (user_id, product_id) LEFT JOIN products p ON p.id = s.product_id
