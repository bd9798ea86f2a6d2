"""DuckDB SQL builders for the SELECT statements and expressions shared across queries."""

from __future__ import annotations

from collections.abc import Iterable

from orderlake.schema import CUSTOMERS, FACT_COLUMNS, LINE_COLUMNS, PRODUCTS, Dimension

MONEY_COLUMNS = (
    "cost_price",
    "retail_price",
    "profit_margin",
    "sub_total",
    "discount_amount",
    "order_total",
    "shipping_cost",
    "total",
)
TYPED_COLUMNS = (
    *MONEY_COLUMNS,
    "discount_percent",
    "order_quantity",
    "order_date",
    "ship_date",
)
FILLED_COLUMNS = tuple(c for c in LINE_COLUMNS if c not in (*TYPED_COLUMNS, "order_no"))


def expand_template(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render the template once per column, replacing '@' with its name, and join the results."""
    return separator.join(template.replace("@", column) for column in columns)


def parse_decimal(expr: str) -> str:
    """Build an expression that parses ``expr`` as a finite decimal number, or null if invalid."""
    pattern = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
    number = f"TRY_CAST({expr} AS DOUBLE)"
    is_parseable = f"regexp_full_match({expr}, '{pattern}') AND isfinite({number})"
    return f"CASE WHEN {is_parseable} THEN {number} END"


LINE_SELECT_LIST = ", ".join(LINE_COLUMNS)
PARSE_MONEY = parse_decimal("translate(@, '$,', '')")
PARSE_PERCENT = parse_decimal("replace(@, '%', '')") + " / 100"
PARSE_QUANTITY = r"""CASE WHEN regexp_full_match(@, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')
    THEN TRY_CAST(trunc(TRY_CAST(@ AS DOUBLE)) AS INTEGER) END"""
PARSE_DAY_FIRST_DATE = r"""CASE WHEN regexp_full_match(@, '\d\d-\d\d-\d{4}') AND @ NOT LIKE '%0000'
    THEN try_strptime(@, '%d-%m-%Y')::DATE END"""
PARSE_YEAR_FIRST_DATE = (
    r"CASE WHEN regexp_full_match(@, '\d{4}-\d\d-\d\d') THEN TRY_CAST(@ AS DATE) END"
)
IS_PLACEHOLDER = "lower(trim(@, ' ')) IN ('', 'na', 'n/a', 'null', 'nan')"
REJECT_REASON = """CASE
    WHEN coalesce(order_no, '') IN ('', '__HIVE_DEFAULT_PARTITION__') THEN 'order_no'
    WHEN total IS NULL THEN 'total'
    WHEN order_total IS NULL THEN 'order_total'
    WHEN order_quantity IS NULL THEN 'order_quantity'
    WHEN order_date IS NULL THEN 'order_date' END"""
IS_VALID = f"({REJECT_REASON} IS NULL)"


def typed_rows(source: str = "raw_orders") -> str:
    """Build a query that parses raw string columns into typed values."""
    return f"""SELECT * REPLACE (
        {expand_template(PARSE_MONEY + " AS @", MONEY_COLUMNS)},
        {expand_template(PARSE_PERCENT + " AS @", ["discount_percent"])},
        {expand_template(PARSE_QUANTITY + " AS @", ["order_quantity"])},
        {expand_template(PARSE_DAY_FIRST_DATE + " AS @", ["order_date", "ship_date"])}) FROM {source}"""


def filled(source: str) -> str:
    """Build a query that fills missing descriptive values with 'Unknown'."""
    fill_template = (
        f"CASE WHEN @ IS NULL OR {IS_PLACEHOLDER} THEN 'Unknown' ELSE @ END AS @"
    )
    return f"SELECT * REPLACE ({expand_template(fill_template, FILLED_COLUMNS)}) FROM {source}"


def clean(source: str = "raw_orders", columns: str = LINE_SELECT_LIST) -> str:
    """Build a query to parse, validate, deduplicate on ``columns`` and fill missing values."""
    return filled(
        f"(SELECT DISTINCT {columns} FROM ({typed_rows(source)}) WHERE {IS_VALID})"
    )


def first_versions(dimension: Dimension, lines: str = "clean", per: str = "") -> str:
    """Build a query for one open version per natural key, taken from its earliest order line."""
    attributes = ", ".join(dimension.attributes)
    per = f", {per}" if per else ""
    return f"""
    SELECT md5({dimension.name}) AS {dimension.key}, {dimension.name}, {attributes},
           order_date AS valid_from, NULL::DATE AS valid_until {per}
    FROM {lines}
    QUALIFY row_number() OVER (PARTITION BY {dimension.name} {per}
                               ORDER BY order_date, {attributes}) = 1"""


def closes_version(dimension: Dimension) -> str:
    """Build a predicate that is true when incoming row ``i`` closes stored version ``s``."""
    has_changes = expand_template("s.@ <> i.@", dimension.attributes, " OR ")
    return f"s.{dimension.key} = i.{dimension.key} AND s.valid_until IS NULL AND ({has_changes})"


def merged_versions(dimension: Dimension, incoming: str | None = None) -> str:
    """Build an SCD Type 2 merge query. Incoming versions come from the cleaned lines by default."""
    stored = f"stored_{dimension.label}s"
    key = dimension.key
    return f"""
    WITH incoming AS ({incoming or first_versions(dimension)})
    SELECT s.* REPLACE (coalesce(i.valid_from, s.valid_until) AS valid_until)
    FROM {stored} s LEFT JOIN incoming i ON {closes_version(dimension)}
    UNION ALL BY NAME
    SELECT i.* FROM {stored} s JOIN incoming i ON {closes_version(dimension)}
    UNION ALL BY NAME
    SELECT * FROM incoming
    WHERE {key} NOT IN (SELECT {key} FROM {stored} WHERE valid_until IS NULL)"""


def snapshots_by_load(
    dimension: Dimension, lines: str = "clean_by_load", stored: str = ""
) -> str:
    """Build a query for dimension snapshots.

    Step 0 is the stored state, and each load with cleaned rows adds one step.
    """
    key = dimension.key
    columns = dimension.columns
    stored = stored or f"stored_{dimension.label}s"
    is_current_step = "i.step = (SELECT max(step) + 1 FROM states)"
    # An all-null sentinel row advances the step number even if the stored dimension is empty.
    return f"""
    WITH RECURSIVE incoming AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY load_id) AS step
        FROM ({first_versions(dimension, lines, "load_id")})),
    states AS (
        SELECT 0::BIGINT AS step, *, NULL::BIGINT AS opened_by, NULL::BIGINT AS closed_by
        FROM (FROM {stored} UNION ALL SELECT {expand_template("NULL", columns)})
        UNION ALL (
            SELECT s.* REPLACE (s.step + 1 AS step,
                                coalesce(i.valid_from, s.valid_until) AS valid_until,
                                coalesce(i.load_id, s.closed_by) AS closed_by)
            FROM states s LEFT JOIN incoming i ON i.step = s.step + 1 AND {closes_version(dimension)}
            WHERE s.step < (SELECT max(step) FROM incoming)
            UNION ALL
            SELECT i.step, {expand_template("i.@", columns)}, i.load_id, NULL
            FROM states s JOIN incoming i ON i.step = s.step + 1 AND {closes_version(dimension)}
            UNION ALL
            SELECT i.step, {expand_template("i.@", columns)}, i.load_id, NULL
            FROM incoming i ANTI JOIN (FROM states WHERE valid_until IS NULL) s USING ({key})
            WHERE {is_current_step}))
    SELECT * FROM states WHERE {key} IS NOT NULL"""


def valid_on_inclusive(alias: str, date: str) -> str:
    """Build a predicate that version ``alias`` is valid on ``date``, with both bounds inclusive."""
    return f"{date} BETWEEN {alias}.valid_from AND coalesce({alias}.valid_until, '2099-12-31')"


def valid_on_end_exclusive(alias: str, date: str) -> str:
    """Build a predicate that version ``alias`` is valid on ``date``, excluding its end date."""
    return f"{alias}.valid_from <= {date} AND {date} < coalesce({alias}.valid_until, 'infinity')"


def all_version_facts(lines: str = "clean") -> str:
    """Build a fact query joining each line to all dimension versions valid on its order date.

    Expects relations named customers and products.
    """
    return f"""
    SELECT {", ".join(FACT_COLUMNS)} FROM (SELECT *, order_date AS date_key FROM {lines}) l
    LEFT JOIN customers c ON c.customer_name = l.customer_name AND {valid_on_inclusive("c", "date_key")}
    LEFT JOIN products p ON p.product_name = l.product_name AND {valid_on_inclusive("p", "date_key")}"""


def single_version_matches(
    lines: str, customers: str, products: str, also: str = "TRUE"
) -> str:
    """Build a point-in-time join matching each line to at most one version per dimension.

    ``also`` is an extra join condition, where ``l`` is the line and '@' is the version.
    """
    return f"""
    SELECT order_no, order_date AS date_key, customer_key, c.valid_from AS customer_valid_from,
           product_key, p.valid_from AS product_valid_from, order_quantity, total
    FROM (SELECT *, row_number() OVER () AS line FROM {lines}) l
    LEFT JOIN {customers} c
        ON c.customer_name = l.customer_name AND {valid_on_end_exclusive("c", "order_date")} AND {expand_template(also, "c")}
    LEFT JOIN {products} p
        ON p.product_name = l.product_name AND {valid_on_end_exclusive("p", "order_date")} AND {expand_template(also, "p")}
    QUALIFY row_number() OVER (PARTITION BY line
        ORDER BY c.valid_from DESC, customer_key, p.valid_from DESC, product_key) = 1
    """


WITH_CLEAN = f"WITH clean AS MATERIALIZED ({clean()})"
WITH_CLEAN_BY_LOAD = f"WITH clean_by_load AS MATERIALIZED ({clean(columns=LINE_SELECT_LIST + ', load_id')})"
FIRST_LOAD_DIMENSION_CTES = f"""customers AS ({first_versions(CUSTOMERS)}),
    products AS ({first_versions(PRODUCTS)})"""
WITH_MERGED = f"{WITH_CLEAN}, customers AS ({merged_versions(CUSTOMERS)}), products AS ({merged_versions(PRODUCTS)})"
