-- Checkout lines whose cart price differs from the catalog price.
SELECT l.line_seq, l.checkout_id, l.product_id, l.price, p.price AS catalog_price,
       CAST(l.price - p.price AS DECIMAL(11,2)) AS difference
FROM checkout_lines l JOIN products p ON p.id = l.product_id
WHERE l.price <> p.price
