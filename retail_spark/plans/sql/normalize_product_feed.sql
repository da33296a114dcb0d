-- Every raw admin product form typed as the shop parses them: leading integer, leading decimal
-- rounded half away from zero to cents, and the upload image (else the current one for updates).
SELECT seq, action, id, name AS product_name,
       coalesce(TRY_CAST(nullif(regexp_extract(quantity, '^[\s\x{0B}\p{Zs}\x{FEFF}\x{2028}\x{2029}]*([+-]?[0-9]+)', 1), '') AS INTEGER), 0) AS quantity,
       CASE WHEN price IS NULL OR regexp_extract(price, '^[\s\x{0B}\p{Zs}\x{FEFF}\x{2028}\x{2029}]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) = ''
            THEN CAST(0 AS DECIMAL(10,2))
            ELSE TRY_CAST(round(TRY_CAST(regexp_extract(price, '^[\s\x{0B}\p{Zs}\x{FEFF}\x{2028}\x{2029}]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2))
       END AS price,
       CASE WHEN action = 'update' THEN coalesce(nullif(image, ''), nullif(current_image, ''))
            ELSE nullif(image, '') END AS image
FROM product_changes
