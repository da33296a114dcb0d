-- Final carts after replaying the whole command log from empty carts: clears split each user's log
-- into epochs, and inside an epoch every cart line walks its own commands in seq order.
WITH RECURSIVE
ev AS (
  SELECT seq, any_value(user_id) AS user_id, any_value(product_id) AS product_id,
         any_value(action) AS action, any_value(quantity) AS quantity
  FROM cart_events GROUP BY seq),
tagged AS (
  SELECT ev.*,
         coalesce(max(CASE WHEN action = 'clear' THEN seq END) OVER (
           PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), -1) AS epoch,
         coalesce(max(CASE WHEN action = 'clear' THEN seq END) OVER (PARTITION BY user_id), -1) AS last_epoch
  FROM ev),
ranked AS (
  SELECT t.seq, t.user_id, t.product_id, t.action, t.epoch, t.last_epoch,
         CASE WHEN t.quantity IS NULL OR t.quantity = 0 THEN 1 ELSE t.quantity END AS q,
         p.quantity AS stock, p.price AS catalog_price, p.product_name AS catalog_name,
         row_number() OVER (PARTITION BY t.user_id, t.product_id, t.epoch ORDER BY t.seq) AS k
  FROM tagged t LEFT JOIN products p ON p.id = t.product_id
  WHERE t.action <> 'clear'),
walk(user_id, product_id, epoch, last_epoch, k, present, qty, price, name, added_seq) AS (
  SELECT DISTINCT user_id, product_id, epoch, last_epoch, 0, false, 0,
         CAST(NULL AS DECIMAL(10,2)), CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT)
  FROM ranked
  UNION ALL
  SELECT w.user_id, w.product_id, w.epoch, w.last_epoch, r.k, n.present,
         CASE WHEN n.present THEN n.qty ELSE 0 END,
         CASE WHEN a.creates THEN r.catalog_price WHEN n.present THEN w.price END,
         CASE WHEN a.creates THEN r.catalog_name WHEN n.present THEN w.name END,
         CASE WHEN a.creates THEN r.seq WHEN n.present THEN w.added_seq END
  FROM walk w JOIN ranked r
    ON r.user_id = w.user_id AND r.product_id IS NOT DISTINCT FROM w.product_id
   AND r.epoch = w.epoch AND r.k = w.k + 1,
  LATERAL (SELECT r.action = 'add' AND r.q >= 0 AND r.stock IS NOT NULL
                  AND (CASE WHEN w.present THEN w.qty ELSE 0 END) + r.q <= r.stock AS fits,
                  r.action = 'add' AND r.q >= 0 AND r.stock IS NOT NULL AND NOT w.present
                  AND r.q <= r.stock AS creates) a,
  LATERAL (SELECT CASE r.action
                    WHEN 'add' THEN w.present OR a.fits
                    WHEN 'decrease' THEN w.present AND w.qty - 1 > 0
                    WHEN 'remove' THEN false
                    ELSE w.present END AS present,
                  CASE WHEN r.action = 'add' AND a.fits THEN (CASE WHEN w.present THEN w.qty ELSE 0 END) + r.q
                       WHEN r.action = 'increase' AND w.present AND r.stock IS NOT NULL
                            AND w.qty + 1 <= r.stock THEN w.qty + 1
                       WHEN r.action = 'decrease' AND w.present THEN w.qty - 1
                       ELSE w.qty END AS qty) n)
SELECT user_id, product_id, CAST(qty AS INTEGER) AS quantity, price, name AS product_name, added_seq
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, product_id, epoch ORDER BY k DESC) AS rn FROM walk)
WHERE rn = 1 AND present AND epoch = last_epoch
