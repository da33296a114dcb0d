-- Add forms typed into catalog rows with ids above every catalog and form id, increasing with seq.
WITH top AS (SELECT greatest((SELECT coalesce(max(id), 0) FROM products),
                             (SELECT coalesce(max(id), 0) FROM product_changes)) AS m)
SELECT seq, (SELECT m FROM top) + seq AS id, name AS product_name,
       coalesce(TRY_CAST(nullif(regexp_extract(quantity, '^[\s\x{0B}\p{Zs}\x{FEFF}\x{2028}\x{2029}]*([+-]?[0-9]+)', 1), '') AS INTEGER), 0) AS quantity,
       CASE WHEN price IS NULL OR regexp_extract(price, '^[\s\x{0B}\p{Zs}\x{FEFF}\x{2028}\x{2029}]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) = ''
            THEN CAST(0 AS DECIMAL(10,2))
            ELSE TRY_CAST(round(TRY_CAST(regexp_extract(price, '^[\s\x{0B}\p{Zs}\x{FEFF}\x{2028}\x{2029}]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2))
       END AS price,
       nullif(image, '') AS image
FROM product_changes WHERE action = 'add'
