"""Full-table analytics: finances, pay, personnel, fuzzy name matching and data quality."""
