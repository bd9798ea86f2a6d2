"""Sources and sinks: CSV drop folders, Parquet inputs, warehouse tables and scratch storage."""
