WITH counted(rule_id, total_records, failed_records) AS (
    SELECT 'COMP-orders-o_custkey', count(*), count(*) - count(o_custkey) FROM orders
    UNION ALL SELECT 'COMP-orders-o_orderdate', count(*), count(*) - count(o_orderdate) FROM orders
    UNION ALL SELECT 'COMP-lineitem-l_shipdate', count(*), count(*) - count(l_shipdate) FROM lineitem
    UNION ALL SELECT 'UNIQ-lineitem', coalesce(sum(n), 0)::BIGINT, count(*) FILTER (n > 1)
              FROM (SELECT count(*) AS n FROM lineitem GROUP BY l_orderkey, l_linenumber)
    UNION ALL SELECT 'REF-orders-customer', count(*), count(*) - count(c_custkey)
              FROM orders LEFT JOIN customer ON o_custkey = c_custkey
    UNION ALL SELECT 'REF-lineitem-orders', count(*), count(*) - count(o_orderkey)
              FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey
    UNION ALL SELECT 'REF-lineitem-part', count(*), count(*) - count(p_partkey)
              FROM lineitem LEFT JOIN part ON l_partkey = p_partkey
    UNION ALL SELECT 'REF-lineitem-supplier', count(*), count(*) - count(s_suppkey)
              FROM lineitem LEFT JOIN supplier ON l_suppkey = s_suppkey
    UNION ALL SELECT 'DOM-customer-c_acctbal', count(c_acctbal), count(*) FILTER (c_acctbal < 0) FROM customer
    UNION ALL SELECT 'DOM-lineitem-l_quantity', count(l_quantity), count(*) FILTER (l_quantity <= 0) FROM lineitem
    UNION ALL SELECT 'DATE-o_orderdate <= l_shipdate', count(*), count(*) FILTER (l_shipdate < o_orderdate)
              FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey
)
SELECT *, CASE WHEN failed_records > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM counted
