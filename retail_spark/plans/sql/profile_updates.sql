-- Accounts after profile edits: per field the latest non-empty value wins; passwords are stored hashed.
WITH p AS (SELECT * FROM account_requests WHERE kind = 'patch' AND user_id IS NOT NULL),
w AS (SELECT user_id,
        arg_max(username, CASE WHEN username <> '' THEN seq END) AS username,
        arg_max(email, CASE WHEN email <> '' THEN seq END) AS email,
        arg_max(password, CASE WHEN password <> '' THEN seq END) AS password,
        arg_max(address, CASE WHEN address <> '' THEN seq END) AS address,
        arg_max(contact, CASE WHEN contact <> '' THEN seq END) AS contact,
        arg_max(role, CASE WHEN role <> '' THEN seq END) AS role
      FROM p GROUP BY user_id)
SELECT u.id, coalesce(w.username, u.username) AS username, coalesce(w.email, u.email) AS email,
       coalesce(sha1(w.password), u.password) AS password, coalesce(w.address, u.address) AS address,
       coalesce(w.contact, u.contact) AS contact, coalesce(w.role, u.role) AS role
FROM shop_users u LEFT JOIN w ON w.user_id = u.id
