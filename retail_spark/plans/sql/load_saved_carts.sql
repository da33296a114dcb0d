-- Saved cart lines with the product's current name, price and image.
SELECT c.user_id, c.id AS line_seq, c.product_id, p.product_name, p.price, c.quantity, p.image
FROM cart_items c LEFT JOIN products p ON p.id = c.product_id
