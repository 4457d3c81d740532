"""Read-only reports on spending, merchants, cardholders, fraud and data quality."""
