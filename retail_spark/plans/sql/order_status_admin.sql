-- Orders after admin forms: per order the accepted change with the highest seq sets the status
-- ('cancel' sets 'cancelled', 'set' the lower-cased status); invalid forms are rejected.
WITH v AS (
  SELECT seq, order_id, CASE WHEN action = 'cancel' THEN 'cancelled' ELSE lower(status) END AS new_status
  FROM status_changes
  WHERE order_id IS NOT NULL AND order_id <> 0 AND action IN ('set', 'cancel')
    AND NOT (action = 'set' AND (status IS NULL OR status = ''))),
w AS (SELECT order_id, arg_max(new_status, seq) AS new_status FROM v GROUP BY order_id)
SELECT o.order_id, o.user_id, o.order_date, o.total_amount, coalesce(w.new_status, o.status) AS status
FROM shop_orders o LEFT JOIN w ON w.order_id = o.order_id
