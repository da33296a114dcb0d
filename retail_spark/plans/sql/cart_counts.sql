-- Number of saved lines and units per user.
SELECT u.id AS user_id, CAST(count(c.id) AS BIGINT) AS line_count,
       CAST(coalesce(sum(c.quantity), 0) AS BIGINT) AS unit_count
FROM shop_users u LEFT JOIN cart_items c ON c.user_id = u.id
GROUP BY u.id
