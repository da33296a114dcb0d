-- The admin report (completed, 2025-01-01 through 2025-06-30, customer term 'mar') as formatted text.
WITH o AS (
  SELECT o.order_id, o.order_date, o.status, o.total_amount, u.username, u.email, u.address
  FROM shop_orders o JOIN shop_users u ON u.id = o.user_id
  WHERE lower(o.status) = 'completed'
    AND o.order_date >= TIMESTAMP '2025-01-01 00:00:00' AND o.order_date < TIMESTAMP '2025-07-01 00:00:00'
    AND (lower(u.username) LIKE '%mar%' OR lower(u.email) LIKE '%mar%')),
it AS (
  SELECT i.order_id,
         string_agg(coalesce(p.product_name, '') || ' x ' || CAST(i.quantity AS VARCHAR) || ' (@ $'
                    || CAST(i.price_at_time_of_purchase AS VARCHAR) || ')', '; ' ORDER BY i.item_id) AS items_text
  FROM order_items i LEFT JOIN products p ON p.id = i.product_id
  WHERE i.order_id IN (SELECT order_id FROM o)
  GROUP BY i.order_id)
SELECT o.order_id,
       strftime(o.order_date, '%-m/%-d/%Y, %-I:%M:%S %p') AS order_date_text,
       coalesce(nullif(o.status, ''), 'n/a') AS status_text,
       coalesce(nullif(o.username, ''), 'Guest') AS customer_text,
       coalesce(nullif(o.email, ''), '-') AS email_text,
       coalesce(nullif(o.address, ''), '-') AS address_text,
       coalesce(it.items_text, '') AS items_text,
       '$' || CAST(o.total_amount AS VARCHAR) AS total_text
FROM o LEFT JOIN it ON it.order_id = o.order_id
