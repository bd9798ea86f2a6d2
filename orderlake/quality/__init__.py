"""Data quality reports on source files, bronze rows, customer names and the star schema."""
