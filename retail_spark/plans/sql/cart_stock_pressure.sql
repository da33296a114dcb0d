-- Per catalog product: units in saved carts, carts holding it, stock, and whether saved units exceed stock.
SELECT p.id AS product_id, p.product_name, p.quantity AS stock,
       CAST(coalesce(sum(c.quantity), 0) AS BIGINT) AS saved_units,
       CAST(count(DISTINCT c.user_id) AS BIGINT) AS carts,
       coalesce(sum(c.quantity), 0) > coalesce(p.quantity, 0) AS oversubscribed
FROM products p LEFT JOIN cart_items c ON c.product_id = p.id
GROUP BY p.id, p.product_name, p.quantity
