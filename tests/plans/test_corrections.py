import datetime

from orderlake.plans.corrections import upsert_facts
from tests.comparing import values
from tests.rows import make_bronze_df, parse_date, make_fact, make_facts_df, make_line
from tests.shuffling import shuffles_of

LATER_TIMESTAMP = datetime.datetime(2024, 6, 1)


def test_upsert_applies_latest_valid_records_across_partitions(
    spark, table, either_join
):
    stored = make_facts_df(
        spark,
        make_fact(order_no="corrected", processing_date=None),
        make_fact(order_no="corrected"),
        make_fact(order_no="kept twice"),
        make_fact(order_no="kept twice"),
        make_fact(order_no="untouched", date_key=parse_date("2021-05-05")),
    )
    bronze = make_bronze_df(
        spark,
        make_line(order_no="corrected", total="1"),
        make_line(order_no="corrected", total="2", received_at=LATER_TIMESTAMP),
        make_line(order_no="new", total="3"),
        make_line(order_no="new", total=None, received_at=LATER_TIMESTAMP),
        make_line(order_no="tied", total="4"),
        make_line(order_no="tied", total="$4.00"),
        make_line(order_no="tied", total="5"),
    )
    table.overwrite(stored, "processing_date")
    (untouched_file,) = (
        path for path in table.read().inputFiles() if "2021-05" in path
    )

    for rewritten_partitions in (
        {None, parse_date("2022-01-01"), parse_date("2024-01-01")},
        {parse_date("2024-01-01")},
    ):
        assert upsert_facts(table, bronze) == rewritten_partitions
        assert untouched_file in table.read().inputFiles()
        assert values(table.read(), "order_no", "total") == [
            ("corrected", 2.0),
            ("kept twice", 10.0),
            ("kept twice", 10.0),
            ("new", 3.0),
            ("tied", 4.0),
            ("tied", 5.0),
            ("untouched", 10.0),
        ]


def test_upsert_shuffles_incoming_lines_and_retained_facts_once_each(
    spark, table, configure
):
    retained_fact = make_fact(order_no="kept", date_key=parse_date("2024-01-05"))
    untouched_fact = make_fact(order_no="untouched", date_key=parse_date("2024-03-05"))
    table.overwrite(
        make_facts_df(spark, retained_fact, untouched_fact), "processing_date"
    )
    superseded_line = make_line(order_no="moved", order_date="01-03-2024")
    bronze = make_bronze_df(
        spark,
        superseded_line,
        make_line(order_no="moved", total="2", received_at=LATER_TIMESTAMP),
    )

    with shuffles_of() as shuffles:
        assert upsert_facts(table, bronze) == {parse_date("2024-01-01")}
    assert len(shuffles) == 2
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with shuffles_of("customer_name") as shuffles:
        assert upsert_facts(table, bronze) == {parse_date("2024-01-01")}
    assert len(shuffles) == 1
    expected = [("kept", 10.0), ("moved", 2.0), ("untouched", 10.0)]
    assert values(table.read(), "order_no", "total") == expected
