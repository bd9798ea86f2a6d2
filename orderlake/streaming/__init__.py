"""Warehouse jobs implemented as fault-tolerant Structured Streaming queries."""
