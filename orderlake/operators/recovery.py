"""Reparse rejected rows with lenient rules, so that one malformed field doesn't drop a sale."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.parsing import parse_loose_date
from orderlake.operators.cleansing import (
    ORDER_RULES,
    distinct_passing,
    fill_descriptions,
    parse_columns,
)

LENIENT_RULES = replace(
    ORDER_RULES,
    parsers={
        **ORDER_RULES.parsers,
        "order_date": parse_loose_date,
        "ship_date": parse_loose_date,
    },
)

_UNITS_EXPR = "round(try_divide(sub_total, retail_price))"

# Expressions that derive a required amount from the line's other amounts, applied in this order.
DERIVATIONS = {
    "order_quantity": f"""CASE WHEN abs({_UNITS_EXPR} * retail_price - sub_total) < 0.005
                               THEN try_cast({_UNITS_EXPR} AS int) END""",
    "order_total": "round(sub_total - discount_amount, 2)",
    "total": "round(order_total + shipping_cost, 2)",
}


def recover_rejected_lines(bronze: DataFrame) -> DataFrame:
    """Return the rejected rows that can be repaired unambiguously, as clean lines for review.

    Dates are parsed in additional unambiguous formats. An unparseable amount is derived from the
    line's other amounts. repaired_columns lists the columns that originally failed validation.
    Rows without an order number remain rejected.
    """
    failed_columns = [
        F.when(F.isnull(ORDER_RULES.parsers[c](c)), c) for c in ORDER_RULES.required
    ]
    flagged = bronze.withColumn("repaired_columns", F.concat_ws(",", *failed_columns))
    lines = parse_columns(
        flagged.filter("repaired_columns != ''").distinct(), LENIENT_RULES
    )
    for name, derivation in DERIVATIONS.items():
        lines = lines.withColumn(name, F.ifnull(name, F.expr(derivation)))
    return fill_descriptions(distinct_passing(lines))
