-- Orders and stored amount per day and lower-cased status.
SELECT CAST(order_date AS DATE) AS day, lower(status) AS status, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS amount
FROM shop_orders GROUP BY CAST(order_date AS DATE), lower(status)
