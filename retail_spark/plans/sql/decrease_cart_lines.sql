-- Saved lines (lowest id per pair) after minus-one commands; lines reaching 0 are dropped.
WITH s AS (SELECT user_id, product_id, arg_min(quantity, id) AS quantity FROM cart_items GROUP BY user_id, product_id),
n AS (SELECT user_id, product_id, count(DISTINCT seq) AS n FROM cart_events
      WHERE action = 'decrease' AND product_id IS NOT NULL GROUP BY user_id, product_id)
SELECT user_id, product_id, CAST(s.quantity - coalesce(n.n, 0) AS INTEGER) AS quantity
FROM s LEFT JOIN n USING (user_id, product_id)
WHERE s.quantity - coalesce(n.n, 0) > 0
