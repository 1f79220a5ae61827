WITH routed AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY raw) > 1 THEN 'duplicate'
                   WHEN payment_installments >= 1 THEN 'clean'
                   WHEN payment_installments < 1 THEN 'quarantine'
                   ELSE 'unaccounted' END AS route
    FROM typed_payments
)
SELECT route, payment_type, count(*) AS row_count, sum(payment_value) AS payment_value FROM routed GROUP BY ALL
