-- Products whose name contains 'oat' (the trimmed search term) ignoring case.
SELECT id, product_name, quantity, price, image FROM products
WHERE lower(product_name) LIKE lower('%' || trim('  oat ') || '%')
