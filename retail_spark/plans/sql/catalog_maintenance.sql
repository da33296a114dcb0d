-- Catalog after all admin forms in seq order: a known product leaves at its first delete unless it was
-- ever ordered; the latest update before that replaces all four fields; adds get ids above every
-- catalog and form id (highest id + seq).
WITH typed AS (
  SELECT seq, action, id, name AS product_name,
         coalesce(TRY_CAST(nullif(regexp_extract(quantity, '^[\s\x{0B}\p{Zs}\x{FEFF}\x{2028}\x{2029}]*([+-]?[0-9]+)', 1), '') AS INTEGER), 0) AS quantity,
         CASE WHEN price IS NULL OR regexp_extract(price, '^[\s\x{0B}\p{Zs}\x{FEFF}\x{2028}\x{2029}]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) = ''
              THEN CAST(0 AS DECIMAL(10,2))
              ELSE TRY_CAST(round(TRY_CAST(regexp_extract(price, '^[\s\x{0B}\p{Zs}\x{FEFF}\x{2028}\x{2029}]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2))
         END AS price,
         CASE WHEN action = 'update' THEN coalesce(nullif(image, ''), nullif(current_image, ''))
              ELSE nullif(image, '') END AS image
  FROM product_changes),
removal AS (
  SELECT c.id, min(c.seq) AS deleted_at FROM product_changes c
  WHERE c.action = 'delete' AND c.id IN (SELECT id FROM products)
    AND c.id NOT IN (SELECT product_id FROM order_items)
  GROUP BY c.id),
upd AS (
  SELECT t.*, row_number() OVER (PARTITION BY t.id ORDER BY t.seq DESC) AS rn
  FROM typed t LEFT JOIN removal r ON r.id = t.id
  WHERE t.action = 'update' AND t.id IN (SELECT id FROM products)
    AND (r.deleted_at IS NULL OR t.seq < r.deleted_at))
SELECT p.id,
       CASE WHEN u.id IS NULL THEN p.product_name ELSE u.product_name END AS product_name,
       CASE WHEN u.id IS NULL THEN p.quantity ELSE u.quantity END AS quantity,
       CASE WHEN u.id IS NULL THEN p.price ELSE u.price END AS price,
       CASE WHEN u.id IS NULL THEN p.image ELSE u.image END AS image
FROM products p LEFT JOIN upd u ON u.id = p.id AND u.rn = 1
WHERE p.id NOT IN (SELECT id FROM removal)
UNION ALL
SELECT greatest((SELECT coalesce(max(id), 0) FROM products),
                (SELECT coalesce(max(id), 0) FROM product_changes)) + seq,
       product_name, quantity, price, image
FROM typed WHERE action = 'add'
