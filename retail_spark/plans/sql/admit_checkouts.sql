-- Checkouts decided one at a time in checkout_id order against the stock left by earlier
-- accepted ones; a rejected checkout consumes nothing and its lowest failing line names the reason.
WITH RECURSIVE
pairs AS (
  SELECT checkout_id, product_id, sum(quantity) AS demand, min(line_seq) AS first_line
  FROM checkout_lines GROUP BY checkout_id, product_id),
heads AS (
  SELECT h.checkout_id, h.user_id, h.nonpos, h.total, p.pairs,
         row_number() OVER (ORDER BY h.checkout_id) AS k
  FROM (SELECT checkout_id, min(user_id) AS user_id, bool_or(quantity <= 0) AS nonpos,
               sum(price * quantity) AS total
        FROM checkout_lines GROUP BY checkout_id) h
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
  WHERE w.k > 0)
SELECT checkout_id, user_id, accepted, reason, total_amount FROM decisions
