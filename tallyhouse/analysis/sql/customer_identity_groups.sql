WITH RECURSIVE holdings AS (
    SELECT customer_unique_id AS person, 'customer ' || customer_id AS held FROM raw_customers
    UNION
    SELECT customer_unique_id, 'review ' || review_id
    FROM raw_customers JOIN raw_orders USING (customer_id) JOIN raw_order_reviews USING (order_id)
), linked AS (
    SELECT DISTINCT a.person, b.person AS other FROM holdings a JOIN holdings b USING (held) WHERE a.person <> b.person
), reached(person, other) AS (
    SELECT person, other FROM linked
    UNION
    SELECT r.person, l.other FROM reached r JOIN linked l ON l.person = r.other
)
SELECT person AS customer_unique_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY person
