"""Data quality checks for input rows that would distort a report."""
