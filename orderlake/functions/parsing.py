"""Parse export strings into typed values. Malformed input becomes null and never fails a job.

Each parser is a single SQL expression. Nearly every job uses a dozen of them, and building those
from Column operators would add a second of Py4J calls to each plan or micro-batch.
"""

from __future__ import annotations

import string
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.names import quoted


def _parse_decimal_sql(column: str, ignoring: str) -> str:
    col_sql = stripped_sql = quoted(column)
    for symbol in ignoring:
        stripped_sql = f"replace({stripped_sql}, '{symbol}')"
    # The cast alone would also accept 'NaN', 'Infinity', '5d' and hexadecimal notation.
    pattern = rf"^[{string.digits}{ignoring}eE \t\n\x0B\f\r.+-]++\z"
    number_sql = (
        f"if({col_sql} RLIKE r'{pattern}', try_cast({stripped_sql} AS double), NULL)"
    )
    # The modulo preserves finite values and turns overflow into NaN without parsing twice.
    return f"nanvl({number_sql} % {sys.float_info.max}D, NULL)"


def parse_money(column: str) -> Column:
    """Parse dollar amounts like '$1,062.59' or '-$5.00'; '($5.00)' and '3.03 €' become null."""
    return F.expr(_parse_decimal_sql(column, ignoring="$,"))


def parse_percent(column: str) -> Column:
    """Parse a percentage as a fraction, e.g. '7%' becomes 0.07."""
    return F.expr(_parse_decimal_sql(column, ignoring="%")) / 100


def parse_quantity(column: str) -> Column:
    """Parse a 32-bit integer, truncating toward zero.

    '5.7' becomes 5 and '.5' becomes 0; '1,000' and '1e3' become null.
    """
    col_sql = quoted(column)
    return F.expr(rf"""CASE WHEN {col_sql} RLIKE r'^\s*+[+-]?\d++(?:\.\d*+)?\s*+\z'
                  THEN try_cast(substring_index({col_sql}, '.', 1) AS int)
                  WHEN {col_sql} RLIKE r'^\s*+[+-]?\.\d++\s*+\z' THEN 0 END""")


def parse_day_first_date(column: str) -> Column:
    """Strictly parse a valid dd-MM-yyyy date, regardless of session time zone or parser policy."""
    col_sql = quoted(column)
    pattern = r"^\d\d-\d\d-(?!0000)\d{4}\z"
    iso_sql = f"concat(substr({col_sql}, 7, 4), substr({col_sql}, 3, 4), substr({col_sql}, 1, 2))"
    return F.expr(
        f"if({col_sql} RLIKE r'{pattern}', try_cast({iso_sql} AS date), NULL)"
    )


def parse_year_first_date(column: str) -> Column:
    """Strictly parse a valid yyyy-MM-dd date."""
    col_sql = quoted(column)
    pattern = r"^(?!0000)\d{4}-\d\d-\d\d\z"
    return F.expr(
        f"if({col_sql} RLIKE r'{pattern}', try_cast({col_sql} AS date), NULL)"
    )


def parse_loose_date(column: str) -> Column:
    """Parse a day-first or year-first date with a four-digit year: '1/2/2024' or '2024.02.01'."""
    normalized_sql = f"translate(trim({quoted(column)}), '/.', '--')"
    iso_sql = rf"regexp_replace({normalized_sql}, r'^(\d\d?)-(\d\d?)-(\d{{4}})\z', '$3-$2-$1')"
    full_match_sql = rf"regexp_extract({iso_sql}, r'^(?!0000)\d{{4}}-\d\d?-\d\d?\z', 0)"
    return F.expr(f"try_cast({full_match_sql} AS date)")
