-- Per product named by add commands: commands, units asked (null/0 as 1, negatives left out), stock.
WITH a AS (SELECT seq, any_value(product_id) AS product_id, any_value(quantity) AS quantity
           FROM cart_events WHERE action = 'add' AND product_id IS NOT NULL GROUP BY seq)
SELECT a.product_id, CAST(count(*) AS BIGINT) AS add_commands,
       CAST(sum(CASE WHEN a.quantity IS NULL OR a.quantity = 0 THEN 1 WHEN a.quantity < 0 THEN 0 ELSE a.quantity END) AS BIGINT) AS units_requested,
       any_value(p.quantity) AS stock, any_value(p.id) IS NOT NULL AS in_catalog
FROM a LEFT JOIN products p ON p.id = a.product_id
GROUP BY a.product_id
