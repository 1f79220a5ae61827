SELECT rule_id, total_records, failed_records, status FROM quality_validation WHERE table_name = 'order_items'
