SELECT *, 'REF-' || child || '-' || parent AS rule_id
FROM (VALUES ('orders', 'customer_id', 'customers'),
             ('order_items', 'order_id', 'orders'),
             ('order_items', 'product_id', 'products'),
             ('order_items', 'seller_id', 'sellers'),
             ('order_payments', 'order_id', 'orders'),
             ('order_reviews', 'order_id', 'orders')) AS links(child, column_name, parent)
