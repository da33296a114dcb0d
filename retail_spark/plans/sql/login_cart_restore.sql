-- Saved carts reloaded for every successful sign-in (lowest matching account) with current catalog details.
WITH a AS (SELECT seq, email, password FROM account_requests
           WHERE kind = 'login' AND email <> '' AND password <> ''),
m AS (SELECT a.seq, min(u.id) AS user_id
      FROM a JOIN shop_users u ON lower(u.email) = lower(a.email) AND lower(u.password) = sha1(a.password)
      GROUP BY a.seq)
SELECT m.seq, m.user_id, c.id AS line_seq, c.product_id, c.quantity, p.product_name, p.price, p.image
FROM m JOIN cart_items c ON c.user_id = m.user_id LEFT JOIN products p ON p.id = c.product_id
