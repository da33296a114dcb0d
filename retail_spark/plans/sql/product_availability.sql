-- Whether each product can be bought and how many units a shopper may pick (0..10).
SELECT id, product_name, quantity, coalesce(quantity, 0) > 0 AS in_stock,
       CAST(least(10, greatest(0, coalesce(quantity, 0))) AS INTEGER) AS max_selectable
FROM products
