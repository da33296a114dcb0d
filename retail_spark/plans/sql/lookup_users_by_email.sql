-- Typed sign-in e-mails resolved to the lowest-id account with the same e-mail ignoring case.
WITH k AS (SELECT DISTINCT email FROM account_requests WHERE kind = 'login' AND email IS NOT NULL),
w AS (SELECT lower(email) AS ek, arg_min(id, id) AS user_id, arg_min(username, id) AS username,
             arg_min(role, id) AS role
      FROM shop_users GROUP BY lower(email))
SELECT k.email, w.user_id IS NOT NULL AS found, w.user_id, w.username, w.role
FROM k LEFT JOIN w ON w.ek = lower(k.email)
