WITH totals(measure, staged, kept, quarantined, unaccounted) AS (
    SELECT 'price', sum(price), sum(price), NULL, NULL FROM clean_order_items
    UNION ALL SELECT 'freight_value', sum(freight_value), sum(freight_value), NULL, NULL FROM clean_order_items
    UNION ALL SELECT 'payment_value', sum(payment_value),
                     sum(payment_value) FILTER (payment_installments >= 1),
                     sum(payment_value) FILTER (payment_installments < 1),
                     sum(payment_value) FILTER (payment_installments IS NULL)
              FROM typed_payments
)
SELECT measure, coalesce(staged, 0) AS staging_total, coalesce(kept, 0) AS clean_total,
       coalesce(quarantined, 0) AS quarantined_total, coalesce(unaccounted, 0) AS unaccounted_total,
       staging_total = clean_total AS is_match
FROM totals
