-- Sign-in attempts labelled missing_field, invalid or ok with the lowest matching account.
WITH a AS (SELECT seq, email, password FROM account_requests WHERE kind = 'login'),
m AS (SELECT a.seq, min(u.id) AS user_id
      FROM a JOIN shop_users u
        ON lower(u.email) = lower(a.email) AND lower(u.password) = sha1(a.password)
      WHERE a.email <> '' AND a.password <> ''
      GROUP BY a.seq)
SELECT a.seq,
       CASE WHEN a.email IS NULL OR a.email = '' OR a.password IS NULL OR a.password = '' THEN 'missing_field'
            WHEN m.user_id IS NOT NULL THEN 'ok' ELSE 'invalid' END AS outcome,
       m.user_id, u.role, coalesce(u.role = 'admin', false) AS is_admin
FROM a LEFT JOIN m ON m.seq = a.seq LEFT JOIN shop_users u ON u.id = m.user_id
