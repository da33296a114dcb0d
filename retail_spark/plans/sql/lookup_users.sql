-- Profiles of the distinct non-null user ids of orders, with a found flag.
WITH k AS (SELECT DISTINCT user_id FROM shop_orders WHERE user_id IS NOT NULL)
SELECT k.user_id, u.id IS NOT NULL AS found, u.username, u.email, u.address, u.contact, u.role
FROM k LEFT JOIN shop_users u ON u.id = k.user_id
