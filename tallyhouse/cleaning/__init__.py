"""Cast string-typed staging tables to their target schemas and quarantine invalid records."""
