SELECT order_purchase_timestamp::DATE AS order_day, product_category,
       count(*) AS total_items, sum(price) AS gmv, sum(freight_value) AS total_freight
FROM described_items
GROUP BY ALL
