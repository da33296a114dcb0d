-- Catalog after edit forms: the latest update of a known id replaces all four fields.
WITH f AS (
  SELECT seq, id, name AS product_name,
         coalesce(TRY_CAST(nullif(regexp_extract(quantity, '^[\s\x{0B}\p{Zs}\x{FEFF}\x{2028}\x{2029}]*([+-]?[0-9]+)', 1), '') AS INTEGER), 0) AS quantity,
         CASE WHEN price IS NULL OR regexp_extract(price, '^[\s\x{0B}\p{Zs}\x{FEFF}\x{2028}\x{2029}]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) = ''
              THEN CAST(0 AS DECIMAL(10,2))
              ELSE TRY_CAST(round(TRY_CAST(regexp_extract(price, '^[\s\x{0B}\p{Zs}\x{FEFF}\x{2028}\x{2029}]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2))
         END AS price,
         coalesce(nullif(image, ''), nullif(current_image, '')) AS image,
         row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
  FROM product_changes WHERE action = 'update' AND id IS NOT NULL)
SELECT p.id,
       CASE WHEN f.id IS NULL THEN p.product_name ELSE f.product_name END AS product_name,
       CASE WHEN f.id IS NULL THEN p.quantity ELSE f.quantity END AS quantity,
       CASE WHEN f.id IS NULL THEN p.price ELSE f.price END AS price,
       CASE WHEN f.id IS NULL THEN p.image ELSE f.image END AS image
FROM products p LEFT JOIN f ON f.id = p.id AND f.rn = 1
