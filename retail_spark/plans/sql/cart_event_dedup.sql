-- One row per seq of the command log with the number of copies sent.
SELECT seq, any_value(ts) AS ts, any_value(user_id) AS user_id, any_value(product_id) AS product_id,
       any_value(action) AS action, any_value(quantity) AS quantity, CAST(count(*) AS BIGINT) AS copies
FROM cart_events GROUP BY seq
