"""Business analyses beyond the marts. Orders, customers and products are deduplicated before counting."""
