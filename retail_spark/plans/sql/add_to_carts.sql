-- Add commands applied in seq order per cart line, starting from the saved carts (lowest id per pair);
-- an add is accepted only if the line still fits stock.
WITH RECURSIVE
adds AS (
  SELECT seq, any_value(user_id) AS user_id, any_value(product_id) AS product_id, any_value(quantity) AS quantity
  FROM cart_events WHERE action = 'add' GROUP BY seq),
ranked AS (
  SELECT a.seq, a.user_id, a.product_id,
         CASE WHEN a.quantity IS NULL OR a.quantity = 0 THEN 1 ELSE a.quantity END AS q, p.quantity AS stock,
         row_number() OVER (PARTITION BY a.user_id, a.product_id ORDER BY a.seq) AS k
  FROM adds a LEFT JOIN products p ON p.id = a.product_id),
saved AS (
  SELECT user_id, product_id, arg_min(quantity, id) AS q0 FROM cart_items GROUP BY user_id, product_id),
walk(user_id, product_id, k, cur, seq, reason) AS (
  SELECT l.user_id, l.product_id, 0, coalesce(s.q0, 0), CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR)
  FROM (SELECT DISTINCT user_id, product_id FROM ranked) l
  LEFT JOIN saved s ON s.user_id = l.user_id AND s.product_id = l.product_id
  UNION ALL
  SELECT w.user_id, w.product_id, r.k,
         CASE WHEN v.reason IS NULL THEN w.cur + r.q ELSE w.cur END, r.seq, v.reason
  FROM walk w JOIN ranked r
    ON r.user_id = w.user_id AND r.product_id IS NOT DISTINCT FROM w.product_id AND r.k = w.k + 1,
  LATERAL (SELECT CASE WHEN r.q < 0 THEN 'INVALID_QUANTITY'
                       WHEN r.product_id IS NULL OR r.stock IS NULL THEN 'NOT_FOUND'
                       WHEN w.cur + r.q > r.stock THEN 'OUT_OF_STOCK' END AS reason) v)
SELECT seq, user_id, product_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN CAST(cur AS INTEGER) END AS line_quantity
FROM walk WHERE k > 0
