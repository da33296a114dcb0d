-- Saved lines (lowest id per pair) not named by a remove command.
WITH s AS (SELECT user_id, product_id, arg_min(quantity, id) AS quantity FROM cart_items GROUP BY user_id, product_id)
SELECT user_id, product_id, quantity FROM s
WHERE NOT EXISTS (SELECT 1 FROM cart_events e WHERE e.action = 'remove' AND e.product_id IS NOT NULL
                  AND e.user_id = s.user_id AND e.product_id = s.product_id)
