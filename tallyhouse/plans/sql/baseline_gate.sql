SELECT metric, approved::DOUBLE AS expected, coalesce(value, 0) AS actual,
       if(round(abs(actual - expected), 7) < 0.01, 'PASS', 'FAIL') AS status
FROM headline_metrics
JOIN (VALUES ('Orders', 99441), ('Customers', 96096), ('Repeat customers', 2997), ('GMV', 13591643.70),
             ('Freight', 2251909.54), ('Merchandise + Freight', 15843553.24), ('Items sold', 112650),
             ('Average Review Score', 4.09), ('Payment Value', 16008683.49), ('Timestamp anomalies', 1382),
             ('Missing product categories', 610), ('Invalid payment records', 2), ('Invalid product records', 6),
             ('Total invalid records', 8)) AS baseline(metric, approved) USING (metric)
