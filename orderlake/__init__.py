"""A layered order warehouse on PySpark that loads CSV exports into a versioned star schema."""

__version__ = "0.1.0"
