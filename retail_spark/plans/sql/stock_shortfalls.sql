-- Checkout lines asking for more units than the catalog holds (missing products hold 0).
SELECT l.checkout_id, l.line_seq, l.product_id,
       CASE WHEN p.id IS NULL THEN '#' || CAST(l.product_id AS VARCHAR) ELSE p.product_name END AS product_name,
       l.quantity AS requested, CAST(coalesce(p.quantity, 0) AS INTEGER) AS available
FROM checkout_lines l LEFT JOIN products p ON p.id = l.product_id
WHERE l.quantity > coalesce(p.quantity, 0)
