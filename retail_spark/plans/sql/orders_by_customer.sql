-- Orders whose customer's username or email contains 'KA' ignoring case ('%' and '_' are wildcards).
SELECT o.order_id, o.user_id, o.order_date, o.total_amount, o.status, u.username, u.email
FROM shop_orders o
JOIN shop_users u ON u.id = o.user_id
WHERE lower(u.username) LIKE lower('%KA%') OR lower(u.email) LIKE lower('%KA%')
