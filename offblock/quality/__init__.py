"""Data quality checks for delivered files, flight records, dimension keys and the fact table."""
