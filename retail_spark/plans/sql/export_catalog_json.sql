-- The catalog rows as stored (the job also writes them as JSON).
SELECT id, product_name, quantity, price, image FROM products
