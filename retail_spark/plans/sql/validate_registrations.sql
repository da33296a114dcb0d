-- Sign-up forms tagged missing_field, short_password (under 6 UTF-16 units) or valid.
SELECT seq,
       CASE WHEN username IS NULL OR username = '' OR email IS NULL OR email = ''
                 OR password IS NULL OR password = '' OR address IS NULL OR address = ''
                 OR contact IS NULL OR contact = '' THEN 'missing_field'
            WHEN length(password) + length(regexp_replace(password, '[^\x{10000}-\x{10FFFF}]', '', 'g')) < 6
                 THEN 'short_password'
            ELSE 'valid' END AS verdict
FROM account_requests WHERE kind = 'register'
