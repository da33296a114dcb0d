-- Distinct product ids of checkout lines looked up in the catalog.
WITH k AS (SELECT DISTINCT product_id FROM checkout_lines)
SELECT k.product_id, p.id IS NOT NULL AS found, p.product_name, p.quantity, p.price, p.image
FROM k LEFT JOIN products p ON p.id = k.product_id
