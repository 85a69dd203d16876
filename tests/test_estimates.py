"""Test that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

from pyspark.sql.functions import col, from_json, struct, to_json, when

from docshred import queries
from docshred.plans.policy import LAYOUT
from docshred.reports.estimates import IDENTIFIER_TAGS, frequent_values
from tests import brute_force
from tests.brute_force import clean, group_by_key, collect_tag_texts
from tests.compare import collect_rows, table


def assert_near(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_path_cardinality(spark, data_dir):
    roots = [root for _, root in brute_force.read_valid_messages(data_dir)]
    exact = group_by_key(
        (path, clean(text))
        for root in roots
        for _, path, text in root.values()
        if clean(text)
    )
    actual = collect_rows(queries.approx_path_cardinality(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        (path, len(values)) for path, values in exact.items()
    )
    for path, _, estimate in actual:
        assert_near(estimate, len(set(exact[path])))


def test_active_agencies(spark, data_dir):
    requests = table(data_dir, "parsed_requests")
    by_day = group_by_key(
        (row["received_at"].date(), list(collect_tag_texts(row["doc"], "AgencyId")))
        for row in requests
    )
    actual = collect_rows(queries.approx_active_agencies(spark, data_dir))
    assert sorted(day for day, *_ in actual) == sorted(by_day)
    for day, count, estimate in actual:
        window = [
            codes
            for other_day, arrivals in by_day.items()
            if 0 <= (day - other_day).days < 30
            for codes in arrivals
        ]
        assert count == len(window)
        assert_near(estimate, len({code for codes in window for code in codes}))


def test_message_sizes(spark, data_dir):
    messages = [
        row
        for row, _ in brute_force.read_unique_messages(data_dir)
        if row["payload"] is not None
    ]
    by_month = group_by_key(
        (row["received_at"].date().replace(day=1), len(row["payload"].encode()))
        for row in messages
    )
    actual = collect_rows(queries.approx_message_sizes(spark, data_dir))
    assert sorted(month for month, *_ in actual) == sorted(by_month)
    for month, count, *estimates, max_size in actual:
        sizes = sorted(by_month[month])
        tolerance = 0.002 * count + 1
        assert (count, max_size) == (len(sizes), sizes[-1])
        for quantile, size in zip((0.5, 0.9, 0.99), estimates):
            assert size in sizes
            assert (
                bisect_left(sizes, size) + 1 - tolerance
                <= quantile * count
                <= bisect_right(sizes, size) + tolerance
            )


def assert_frequent_items(actual: list[tuple], field: str, exact: Counter) -> None:
    total = exact.total()
    reported = {
        value: (estimate, field_total)
        for name, value, estimate, field_total in actual
        if name == field
    }
    assert {
        value for value, count in exact.items() if count >= 0.004 * total
    } <= reported.keys()
    for value, (estimate, field_total) in reported.items():
        assert field_total == total and exact[value] >= 0.002 * total
        assert abs(estimate - exact[value]) <= 0.0003 * total


def test_frequent_values(spark, data_dir):
    actual = collect_rows(queries.approx_frequent_values(spark, data_dir))
    requests = table(data_dir, "parsed_requests")
    for tag in IDENTIFIER_TAGS:
        assert_frequent_items(
            actual,
            tag,
            Counter(
                text for row in requests for text in collect_tag_texts(row["doc"], tag)
            ),
        )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    id_col, num_rows = col("id"), 300_000
    requ_id = (
        when(id_col % 3 == 0, "hot")
        .when(id_col % 249 == 1, "warm")
        .otherwise(id_col.cast("string"))
    )
    doc = from_json(to_json(struct(requ_id.alias("RequId"))), LAYOUT.entry_type)
    exact = Counter(
        "hot" if n % 3 == 0 else "warm" if n % 249 == 1 else str(n)
        for n in range(num_rows)
    )
    actual = collect_rows(
        frequent_values(spark.range(num_rows).select(doc.alias("doc")))
    )
    assert {value for _, value, *_ in actual} == {"hot", "warm"}
    assert_frequent_items(actual, "RequId", exact)
