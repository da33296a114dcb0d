-- Every user's saved-cart amount at current prices; empty carts are 0.
SELECT u.id AS user_id,
       CAST(coalesce((SELECT sum(coalesce(p.price * c.quantity, 0))
                      FROM cart_items c LEFT JOIN products p ON p.id = c.product_id
                      WHERE c.user_id = u.id), 0) AS DECIMAL(20,2)) AS cart_total
FROM shop_users u
