-- Sign-up outcomes; registered forms get id max(id) + seq, a SHA-1 hex password and role 'user'.
WITH r AS (
  SELECT seq, username, email, password,
         CASE WHEN username IS NULL OR username = '' OR email IS NULL OR email = ''
                   OR password IS NULL OR password = '' OR address IS NULL OR address = ''
                   OR contact IS NULL OR contact = '' THEN 'missing_field'
              WHEN length(password) + length(regexp_replace(password, '[^\x{10000}-\x{10FFFF}]', '', 'g')) < 6
                   THEN 'short_password'
              ELSE 'registered' END AS outcome
  FROM account_requests WHERE kind = 'register')
SELECT seq, outcome,
       CASE WHEN outcome = 'registered' THEN (SELECT coalesce(max(id), 0) FROM shop_users) + seq END AS id,
       username, email,
       CASE WHEN outcome = 'registered' THEN sha1(password) END AS password_hash,
       CASE WHEN outcome = 'registered' THEN 'user' END AS role
FROM r
