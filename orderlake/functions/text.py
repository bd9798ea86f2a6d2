"""String expressions for missing-value handling, key generation and normalization."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.names import quoted

# Missing-value placeholders found in exports, and their replacement in the warehouse.
PLACEHOLDERS = ("", "na", "n/a", "null", "nan")
UNKNOWN = "Unknown"


def is_blank(column: str) -> Column:
    """Check whether a value is null, empty or all spaces."""
    return F.expr(f"ifnull(trim({quoted(column)}), '') = ''")


def _is_placeholder_sql(col_sql: str) -> str:
    # Check length first: it rules out most values and is much cheaper than the regex.
    is_short = f"octet_length(trim({col_sql})) <= {max(map(len, PLACEHOLDERS))}"
    return (
        rf"{is_short} AND {col_sql} RLIKE r'(?i)^ *+(?:{'|'.join(PLACEHOLDERS)}) *+\z'"
    )


def is_placeholder(column: str) -> Column:
    """Check for a placeholder, ignoring case and surrounding spaces. Return null for null input."""
    return F.expr(_is_placeholder_sql(quoted(column)))


def fill_unknown(column: str) -> Column:
    """Replace nulls and placeholders with 'Unknown'. Other values are left as is, untrimmed."""
    col_sql = quoted(column)
    return F.expr(
        f"coalesce(if({_is_placeholder_sql(col_sql)}, NULL, {col_sql}), '{UNKNOWN}')"
    )


def hash_key(column: str) -> Column:
    """Return a dimension member's durable key: the MD5 of its name, treating null as empty."""
    return F.md5(F.ifnull(quoted(column), F.lit("")))


def order_of(column: str) -> Column:
    """Extract the order number from an order line number, e.g. '600940' from '600940-2'."""
    return F.substring_index(quoted(column), "-", 1)


def plain_form(column: str) -> Column:
    """Normalize a name by lowercasing ASCII letters and removing all spaces."""
    return F.translate(
        quoted(column), string.ascii_uppercase + " ", string.ascii_lowercase
    )


def csv_field_count(column: str) -> Column:
    """Count CSV fields, ignoring double-quoted commas. An unclosed quote runs to end of line."""
    return F.length(F.regexp_replace(quoted(column), r'"[^"]*+"?|[^",]++', "")) + 1
