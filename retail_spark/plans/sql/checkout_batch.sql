-- Every checkout request run against saved carts and stock: a user's later requests are duplicates,
-- the ticked cart lines (else the whole cart) are bought at catalog price (0 if missing), an empty
-- cart is rejected, and the rest are decided in checkout_id order as in checkout admission.
WITH RECURSIVE
requests AS (
  SELECT checkout_id, min(user_id) AS user_id, min(ts) AS ts FROM checkout_selections GROUP BY checkout_id),
firsts AS (SELECT user_id, min(checkout_id) AS first_id FROM requests GROUP BY user_id),
ticks AS (
  SELECT DISTINCT s.checkout_id, r.user_id, s.product_id
  FROM checkout_selections s JOIN requests r USING (checkout_id) WHERE s.product_id IS NOT NULL),
cart AS (
  SELECT c.user_id, c.id AS line_seq, c.product_id, c.quantity, coalesce(p.price, CAST(0 AS DECIMAL(10,2))) AS price
  FROM cart_items c LEFT JOIN products p ON p.id = c.product_id),
ticked AS (
  SELECT t.checkout_id, c.user_id, c.line_seq, c.product_id, c.quantity, c.price
  FROM ticks t JOIN cart c ON c.user_id = t.user_id AND c.product_id = t.product_id),
chosen AS (
  SELECT * FROM ticked
  UNION ALL
  SELECT r.checkout_id, c.user_id, c.line_seq, c.product_id, c.quantity, c.price
  FROM requests r JOIN cart c ON c.user_id = r.user_id
  WHERE r.checkout_id NOT IN (SELECT checkout_id FROM ticked)),
early AS (
  SELECT r.checkout_id, r.user_id,
         CASE WHEN r.checkout_id <> f.first_id THEN 'DUPLICATE_CHECKOUT'
              WHEN r.checkout_id NOT IN (SELECT checkout_id FROM chosen) THEN 'EMPTY_CART' END AS reason
  FROM requests r JOIN firsts f USING (user_id)),
batch_lines AS (
  SELECT c.checkout_id, c.user_id, r.ts, c.line_seq, c.product_id, c.quantity, c.price
  FROM chosen c JOIN early e USING (checkout_id) JOIN requests r USING (checkout_id)
  WHERE e.reason IS NULL),
pairs AS (
  SELECT checkout_id, product_id, sum(quantity) AS demand, min(line_seq) AS first_line
  FROM batch_lines GROUP BY checkout_id, product_id),
heads AS (
  SELECT h.checkout_id, h.user_id, h.nonpos, h.total, p.pairs,
         row_number() OVER (ORDER BY h.checkout_id) AS k
  FROM (SELECT checkout_id, min(user_id) AS user_id, bool_or(quantity <= 0) AS nonpos,
               sum(price * quantity) AS total
        FROM batch_lines GROUP BY checkout_id) h
  JOIN (SELECT checkout_id, list({f: first_line, p: product_id, d: demand}) AS pairs
        FROM pairs GROUP BY checkout_id) p USING (checkout_id)),
walk(k, stock, checkout_id, reason) AS (
  SELECT 0, (SELECT map(list(id), list(CAST(quantity AS BIGINT))) FROM products),
         CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR)
  UNION ALL
  SELECT h.k,
         CASE WHEN r.reason IS NULL
              THEN map_from_entries(list_transform(map_entries(w.stock), lambda e: {key: e.key,
                   value: e.value - coalesce(list_sum(list_transform(list_filter(h.pairs, lambda x: x.p = e.key),
                                                                    lambda x: x.d)), 0)}))
              ELSE w.stock END,
         h.checkout_id, r.reason
  FROM walk w JOIN heads h ON h.k = w.k + 1,
  LATERAL (SELECT CASE WHEN h.nonpos THEN 'INVALID_QUANTITY'
                       WHEN h.total > 99999999.99 THEN 'TOTAL_TOO_LARGE'
                       ELSE list_transform(list_sort(list_transform(
                              list_filter(h.pairs, lambda x: w.stock[x.p] IS NULL OR x.d > w.stock[x.p]),
                              lambda x: {f: x.f, r: CASE WHEN w.stock[x.p] IS NULL THEN 'NOT_FOUND'
                                                         ELSE 'OUT_OF_STOCK' END})), lambda y: y.r)[1]
                  END AS reason) r),
decisions AS (
  SELECT w.checkout_id, h.user_id, w.reason IS NULL AS accepted, w.reason,
         CASE WHEN w.reason IS NULL THEN CAST(h.total AS DECIMAL(10,2)) END AS total_amount
  FROM walk w JOIN heads h USING (checkout_id)
  WHERE w.k > 0
  UNION ALL
  SELECT checkout_id, user_id, false, reason, CAST(NULL AS DECIMAL(10,2)) FROM early WHERE reason IS NOT NULL)
SELECT checkout_id, user_id, accepted, reason, total_amount,
       CASE WHEN accepted THEN (SELECT max(order_id) FROM shop_orders) + checkout_id END AS order_id
FROM decisions
