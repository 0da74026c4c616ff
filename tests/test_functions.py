"""Tests comparing column expressions with their plain Python equivalents."""

import math
from collections import Counter
from datetime import timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from petalake.functions import numbers, text, times
from petalake.functions.pairs import distinct_entries, get_value
from petalake.functions.sizes import row_bytes
from petalake.functions.strict_json import (
    ANY_JSON,
    json_number,
    json_string,
    parse_object,
)
from petalake.functions.vectors import dot_product
from petalake.schemas import TEXT_PAIRS, build_schema
from tests.support import INF, NAN, at, frame, pairs, rows_of

# Each example triggers a Spark job, so use a few examples with many values each.
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def evaluate_expression(spark, data_type, values, expression):
    """Apply ``expression`` to each value and return the results in input order."""
    df = frame(spark, f"place int, value {data_type}", enumerate(values))
    return [
        result for _, result in rows_of(df.select("place", expression(col("value"))))
    ]


def to_four_decimals(number):
    if abs(float(number)) == INF:
        return str(float(number))
    return f"{Decimal(number).quantize(Decimal('0.0001'), ROUND_HALF_UP, Context(prec=2000)):f}"


def test_number_predicates_are_never_null(spark):
    values = [None, NAN, INF, -INF, -0.0, 1e-300]
    assert evaluate_expression(spark, "double", values, numbers.is_missing) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert evaluate_expression(spark, "double", values, numbers.is_finite) == [
        False,
        False,
        False,
        False,
        True,
        True,
    ]
    assert evaluate_expression(spark, "double", values, numbers.is_positive) == [
        False,
        False,
        True,
        False,
        False,
        True,
    ]


@few_examples
@given(
    st.lists(
        st.from_regex(
            r"[+-]?[0459]{1,45}(\.[0459]{1,45})?([eE][+-]?[0-9]{1,3})?", fullmatch=True
        ),
        min_size=9,
    )
)
def test_four_decimals_matches_exact_decimal_rounding(spark, values):
    values = [*values, "0.00005", "-3e-06", "9" * 40 + ".99995", "1e300", "5e-400"]
    assert evaluate_expression(spark, "string", values, numbers.four_decimals) == list(
        map(to_four_decimals, values)
    )


def test_four_decimals_handles_extreme_exponents(spark):
    cases = {
        "0e10000": "0.0000",
        "-0.0e99999999999": "-0.0000",
        "1e-999999999": "0.0000",
        "1e999999999": "inf",
        "-2e308": "-inf",
        f"0.{'0' * 10_000}25e10001": "2.5000",
    }
    assert evaluate_expression(
        spark, "string", list(cases), numbers.four_decimals
    ) == list(cases.values())


def test_four_decimals_preserves_unparseable_strings(spark):
    values = [None, "", "nan", " 1", "1\n", "1,5", ".5", "٣"]
    assert evaluate_expression(spark, "string", values, numbers.four_decimals) == values


def test_percentages_round_half_up(spark):
    actual = evaluate_expression(
        spark,
        "long",
        [1, 3, 1005, 2000],
        lambda count: numbers.percent_to_one_decimal(count, lit(2000)),
    )
    assert actual == [0.1, 0.2, 50.3, 100.0]


@few_examples
@given(
    st.lists(
        st.lists(
            st.tuples(*[st.sampled_from([None, "", "a", "A", "b"])] * 2), max_size=9
        ),
        min_size=9,
    )
)
def test_distinct_entries_matches_dict_semantics(spark, entry_lists):
    actual = evaluate_expression(
        spark,
        TEXT_PAIRS.simpleString(),
        [pairs(*entries) for entries in entry_lists],
        distinct_entries,
    )
    for entries, deduplicated in zip(entry_lists, actual):
        named_entries = [(name, value) for name, value in entries if name is not None]
        name_counts = Counter(name for name, _ in named_entries)
        assert deduplicated == [
            {"name": n, "value": value, "times": name_counts[n]}
            for n, value in dict(named_entries).items()
        ]


def test_get_value_returns_last_value_even_if_null(spark):
    entry_lists = [
        None,
        [],
        pairs(("a", "1"), ("a", None)),
        pairs(("a", "1"), ("A", "2"), ("a", "3")),
    ]
    assert evaluate_expression(
        spark, TEXT_PAIRS.simpleString(), entry_lists, lambda p: get_value(p, "a")
    ) == [None, None, None, "3"]


def test_matches_whole_words_case_insensitively(spark):
    cases = {
        None: 0,
        "re-check": 1,
        "checkpoint metadata": 0,
        "data_check": 0,
        "DATA,data.Check": 2,
        "ÉTÉ": 1,
    }
    actual = evaluate_expression(
        spark,
        "string",
        cases,
        lambda message: text.count_matched_words(message, "Data (check) été"),
    )
    assert actual == list(cases.values())


def test_query_without_words_matches_nothing(spark):
    assert evaluate_expression(
        spark, "string", ["", ".*"], lambda message: text.has_any_word(message, ".*")
    ) == [False, False]


def test_time_functions_use_utc(spark):
    timestamps = [
        at(8, hours=2, minutes=30),
        at(8, hours=10),
        at(1, microseconds=-1),
        at(-30_000, microseconds=-1),
    ]
    formatted = [f"{ts:%Y-%m-%d %H:%M:%S.%f}" for ts in timestamps]
    hour_starts = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    assert evaluate_expression(spark, "timestamp", timestamps, times.utc_date) == [
        ts.date() for ts in timestamps
    ]
    assert (
        evaluate_expression(
            spark,
            "timestamp",
            timestamps,
            lambda t: times.bucket_start(t, timedelta(hours=1)),
        )
        == hour_starts
    )
    assert (
        evaluate_expression(
            spark,
            "timestamp",
            timestamps,
            lambda t: times.format_utc(t, "yyyy-MM-dd HH:mm:ss.SSSSSS"),
        )
        == formatted
    )
    assert (
        evaluate_expression(spark, "string", formatted, times.parse_utc) == timestamps
    )


def test_invalid_timestamps_parse_to_null(spark):
    values = [
        None,
        "",
        "2025-02-29 00:00:00",
        "2025-03-01 24:00:00",
        "2025-03-01 00:00:60",
        "0000-01-01 00:00:00",
    ]
    assert evaluate_expression(spark, "string", values, times.parse_utc) == [
        None
    ] * len(values)


def test_json_parsing_preserves_value_types(spark):
    def parse_line(line):
        parsed = parse_object(line, build_schema(a=ANY_JSON))
        return array(
            parsed.isNotNull().cast("string"),
            json_number(parsed.a).cast("string"),
            json_string(parsed.a),
        )

    objects = ['{"a": 4}', '{"a": "4"}', '{"a": true}']
    expected = [["true", "4.0", None], ["true", None, "4"], ["true", None, None]]
    assert evaluate_expression(spark, "string", objects, parse_line) == expected
    invalid = [None, '{"a": 4', '{"a": 4} x', '{"a": 4},{}', "[{}]", "4"]
    assert evaluate_expression(spark, "string", invalid, parse_line) == [
        ["false", None, None]
    ] * len(invalid)


def test_dot_product_requires_finite_vectors_of_equal_length(spark):
    valid = [([], []), ([1.5, 2.0], [2.0, -3.0]), ([1e200], [1e200])]
    invalid = [
        (None, []),
        ([1.0], [1.0, 2.0]),
        ([None], [1.0]),
        ([NAN], [1.0]),
        ([INF], [1.0]),
    ]
    actual = evaluate_expression(
        spark,
        "array<array<double>>",
        valid + invalid,
        lambda pair: dot_product(pair[0], pair[1]),
    )
    assert actual == [0.0, -3.0, math.inf] + [None] * len(invalid)


def test_row_bytes_includes_nested_strings(spark):
    df = frame(
        spark,
        build_schema(facts=TEXT_PAIRS),
        [(pairs(("n", "")),), (pairs(("n", "é" * 500)),), (None,)],
    )
    (null_size,), (short_size,), (long_size,) = rows_of(df.select(row_bytes(df.schema)))
    assert 0 < null_size < short_size == long_size - 1000
