-- For every longest stretch of one price of a product ever ordered: what completed orders sold in it.
WITH span AS (SELECT min(order_date) AS opens, max(order_date) AS closes FROM shop_orders),
prices AS (
  SELECT id, TIMESTAMP '0001-01-01' AS ts, -1 AS seq, price FROM products
  UNION ALL
  SELECT id, ts, seq,
         CASE WHEN price IS NULL OR regexp_extract(price, '^[\s\x{0B}\p{Zs}\x{FEFF}\x{2028}\x{2029}]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) = ''
              THEN CAST(0 AS DECIMAL(10,2))
              ELSE TRY_CAST(round(TRY_CAST(regexp_extract(price, '^[\s\x{0B}\p{Zs}\x{FEFF}\x{2028}\x{2029}]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2))
         END
  FROM product_changes WHERE action = 'update' AND id IN (SELECT id FROM products)),
steps AS (
  SELECT id, ts, price, lead(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS until
  FROM prices WHERE id IN (SELECT product_id FROM order_items)),
cut AS (
  SELECT id, greatest(ts, opens) AS a, least(coalesce(until, closes), closes) AS b, price
  FROM steps, span WHERE greatest(ts, opens) < least(coalesce(until, closes), closes)),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND price IS NOT DISTINCT FROM lag(price) OVER w THEN 0 ELSE 1 END AS fresh
  FROM cut WINDOW w AS (PARTITION BY id ORDER BY a)),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY id ORDER BY a) AS n FROM marked),
periods AS (
  SELECT id AS product_id, min(a) AS valid_from, max(b) AS valid_to, any_value(price) AS price
  FROM numbered GROUP BY id, n),
sales AS (
  SELECT i.product_id, o.order_date, i.quantity, i.price_at_time_of_purchase AS paid
  FROM shop_orders o JOIN order_items i USING (order_id) WHERE lower(o.status) = 'completed')
SELECT p.product_id, p.valid_from, p.valid_to, p.price, CAST(coalesce(sum(s.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(s.quantity * s.paid), 0) AS DECIMAL(20,2)) AS revenue,
       coalesce(sum(s.quantity), 0) / (date_diff('microsecond', p.valid_from, p.valid_to) / 86400000000) AS units_per_day
FROM periods p LEFT JOIN sales s ON s.product_id = p.product_id AND s.order_date >= p.valid_from
     AND (s.order_date < p.valid_to OR s.order_date = (SELECT closes FROM span) AND p.valid_to = s.order_date)
GROUP BY p.product_id, p.valid_from, p.valid_to, p.price
