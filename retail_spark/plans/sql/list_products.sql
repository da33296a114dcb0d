-- The whole catalog with its five shop columns.
SELECT id, product_name, quantity, price, image FROM products
