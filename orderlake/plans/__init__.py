"""Warehouse jobs that compose operators and write tables. All are safe to rerun."""
