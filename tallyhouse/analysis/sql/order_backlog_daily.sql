WITH kept AS (
    SELECT o.order_purchase_timestamp::DATE AS placed_on, d.order_delivered_customer_date::DATE AS delivered_on
    FROM lead_orders o LEFT JOIN delivered_orders d USING (order_id)
    WHERE o.order_purchase_timestamp IS NOT NULL AND coalesce(o.order_status, '') NOT IN ('canceled', 'unavailable')
), calendar AS (
    SELECT unnest(generate_series(min(placed_on), max(coalesce(delivered_on, placed_on)), INTERVAL 1 DAY))::DATE
           AS calendar_day
    FROM kept
)
SELECT calendar_day,
       (SELECT count(*) FROM kept WHERE placed_on = calendar_day) AS placed_orders,
       (SELECT count(*) FROM kept WHERE delivered_on = calendar_day) AS delivered_orders,
       (SELECT count(*) FROM kept
        WHERE placed_on <= calendar_day AND coalesce(delivered_on, 'infinity') > calendar_day) AS open_orders
FROM calendar
