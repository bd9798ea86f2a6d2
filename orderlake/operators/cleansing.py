"""Cleanse bronze order lines: parse types, deduplicate, validate and fill missing values."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from orderlake.functions.names import quoted, normalize_column_name
from orderlake.functions.parsing import (
    parse_day_first_date,
    parse_money,
    parse_percent,
    parse_quantity,
)
from orderlake.functions.text import fill_unknown, is_placeholder
from orderlake.operators.metrics import get_observed_metric
from orderlake.operators.placement import LinePartitioner
from orderlake.schema import INGESTION_COLUMNS
from orderlake.sources.table import Partition

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleansingRules:
    """Cleansing rules for a source export. Columns without a rule pass through unchanged."""

    parsers: Mapping[str, Callable[[str], Column]]
    identifier: str
    void_identifiers: tuple[str, ...]
    required: tuple[str, ...]
    descriptive: tuple[str, ...]


# Rules for the order export: column parsers, invalid order numbers, required columns, and the
# descriptive columns that are filled when missing.
ORDER_RULES = CleansingRules(
    parsers={
        "order_date": parse_day_first_date,
        "ship_date": parse_day_first_date,
        "cost_price": parse_money,
        "retail_price": parse_money,
        "profit_margin": parse_money,
        "order_quantity": parse_quantity,
        "sub_total": parse_money,
        "discount_percent": parse_percent,
        "discount_amount": parse_money,
        "order_total": parse_money,
        "shipping_cost": parse_money,
        "total": parse_money,
    },
    identifier="order_no",
    void_identifiers=("", "__HIVE_DEFAULT_PARTITION__"),
    required=("total", "order_total", "order_quantity", "order_date"),
    descriptive=(
        "customer_name",
        "address",
        "city",
        "state",
        "customer_type",
        "account_manager",
        "order_priority",
        "product_name",
        "product_category",
        "product_container",
        "ship_mode",
    ),
)


def standardize_columns(df: DataFrame) -> DataFrame:
    """Normalize column names, adding a numeric suffix to any that collide with an earlier one.

    Source columns whose normalized name collides with an ingestion metadata column also get one.
    """
    names: list[str] = []
    for raw_name in df.columns:
        name, suffix = normalize_column_name(raw_name), 1
        while name in names or (name in INGESTION_COLUMNS and name != raw_name):
            suffix += 1
            name = f"{normalize_column_name(raw_name)}_{suffix}"
        if suffix > 1:
            log.warning(
                "Column %r collides with another and becomes %s", raw_name, name
            )
        names.append(name)
    return df.toDF(*names)


def parse_columns(df: DataFrame, rules: CleansingRules = ORDER_RULES) -> DataFrame:
    """Parse string columns into typed values, keeping all rows and columns."""
    return df.withColumns({name: parse(name) for name, parse in rules.parsers.items()})


def typed_lines(bronze: DataFrame, rules: CleansingRules = ORDER_RULES) -> DataFrame:
    """Return the parsed bronze rows without their ingestion metadata."""
    return parse_columns(bronze.drop(*INGESTION_COLUMNS), rules)


def reject_reason(rules: CleansingRules = ORDER_RULES) -> Column:
    """Return the name of a typed line's first invalid column, or null if the line is valid."""
    identifier = F.col(quoted(rules.identifier))
    is_invalid_id = F.isnull(identifier) | identifier.isin(*rules.void_identifiers)
    reason = F.when(is_invalid_id, rules.identifier)
    for name in rules.required:
        reason = reason.when(F.isnull(quoted(name)), name)
    return reason


def passes_checks(rules: CleansingRules = ORDER_RULES) -> Column:
    """Return whether a typed line has a valid identifier and all required values."""
    return F.isnull(reject_reason(rules))


def needs_filling(rules: CleansingRules = ORDER_RULES) -> Column:
    """Return whether ``fill_descriptions`` would change any value in a line."""
    missing_flags = [
        F.ifnull(is_placeholder(name), F.lit(True)) for name in rules.descriptive
    ]
    return F.array_contains(F.array(missing_flags), True)


def fill_descriptions(df: DataFrame, rules: CleansingRules = ORDER_RULES) -> DataFrame:
    """Replace nulls and placeholders in descriptive columns with 'Unknown'."""
    return df.withColumns({name: fill_unknown(name) for name in rules.descriptive})


def placement_of(
    bronze: DataFrame, counts: Mapping[Partition, int] | None = None
) -> LinePartitioner:
    """Build the partitioner used to cleanse, join and write the bronze order lines."""
    return LinePartitioner(fill_descriptions(typed_lines(bronze)), counts)


def distinct_passing(
    typed: DataFrame,
    rules: CleansingRules = ORDER_RULES,
    summaries: Sequence[Column] = (),
) -> DataFrame:
    """Return the distinct valid lines, with ``summaries`` aggregated over their duplicates."""
    # A plain filter would be pushed down below the parsing and parse the validated columns twice.
    grouped = typed.groupBy(
        [quoted(name) for name in typed.columns if name not in INGESTION_COLUMNS]
    )
    validated = grouped.agg(F.every(passes_checks(rules)).alias("_passes"), *summaries)
    return validated.filter("_passes").drop("_passes")


def clean_lines(
    bronze: DataFrame,
    rules: CleansingRules = ORDER_RULES,
    summaries: Sequence[Column] = (),
    placement: LinePartitioner | None = None,
) -> DataFrame:
    """Parse, deduplicate and validate order lines, then fill missing descriptions.

    Deduplication runs after parsing, so formatting can't hide a duplicate, and before filling, so
    lines that differ in the source stay distinct. ``summaries`` are aggregates over a line's
    duplicates, such as its first load. If ``placement`` is given, it partitions the result.
    """
    typed = parse_columns(bronze, rules)
    deduplicate = partial(distinct_passing, rules=rules, summaries=summaries)
    lines = placement.place(typed, deduplicate) if placement else deduplicate(typed)
    return fill_descriptions(lines, rules)


def passing_lines(bronze: DataFrame, rules: CleansingRules = ORDER_RULES) -> DataFrame:
    """Cleanse lines like ``clean_lines``, but keep duplicates and ingestion metadata.

    Use it where duplicates can't affect the result: it needs no shuffle, and only the columns that
    are validated or used are read and parsed.
    """
    return fill_descriptions(
        parse_columns(bronze, rules).filter(passes_checks(rules)), rules
    )


def rejected_lines(bronze: DataFrame, rules: CleansingRules = ORDER_RULES) -> DataFrame:
    """Return the distinct lines that ``clean_lines`` rejects, with the failing column as reason."""
    rejected = typed_lines(bronze, rules).filter(~passes_checks(rules))
    return rejected.distinct().withColumn("reason", reject_reason(rules))


def _deduplicate(lines: DataFrame) -> DataFrame:
    return lines.distinct()


@dataclass(frozen=True)
class RowCounts:
    """Row counts for a cleansed batch: read = duplicates + rejected + kept."""

    read: int
    duplicates: int
    rejected: int
    kept: int


class InstrumentedCleansing:
    """Cleansing that collects row counts as observed metrics, avoiding a second pass.

    Write either ``kept`` (not yet filled) or ``clean``, then call ``report``. If ``placement`` is
    given, it partitions the output.
    """

    def __init__(
        self,
        bronze: DataFrame,
        rules: CleansingRules = ORDER_RULES,
        placement: LinePartitioner | None = None,
    ):
        self._read = Observation()
        self._checked = Observation()
        row_count = F.count("*").alias("rows")
        is_valid = passes_checks(rules)
        typed = typed_lines(bronze, rules).observe(self._read, row_count)
        lines = (
            placement.place(typed, _deduplicate) if placement else _deduplicate(typed)
        )
        observed = lines.observe(
            self._checked, row_count, F.count_if(is_valid).alias("kept")
        )
        self.kept = observed.filter(is_valid)
        self.clean = fill_descriptions(self.kept, rules)

    def report(self, batch: str) -> RowCounts:
        """Log and return the row counts, with a warning if any rows were rejected."""
        read = get_observed_metric(self._read, "rows")
        distinct = get_observed_metric(self._checked, "rows")
        valid = get_observed_metric(self._checked, "kept")
        counts = RowCounts(read, read - distinct, distinct - valid, valid)
        log.info(
            "%s: %d rows read, %d duplicates, %d kept",
            batch,
            read,
            counts.duplicates,
            valid,
        )
        if counts.rejected:
            log.warning(
                "%s: %d rows rejected by the quality checks", batch, counts.rejected
            )
        return counts
