"""Tests for data quality rules and their pass/fail results."""

import pytest

from petalake.operators import checks
from petalake.operators.checks import QualityError, run_checks
from tests.support import NAN, frame, get_physical_plan, rows_of, collect_values

SCHEMA = "site string, size double, kind string"
RECORDS = [("a", 1.0, "x"), ("a", NAN, "y"), ("a", 3.0, None), (None, 0.0, "")]

# (rule, observed value, passed) for each rule evaluated on RECORDS.
EXPECTED_RESULTS = [
    (checks.row_count(4, 4), 4, True),
    (checks.no_missing_values(["size", "kind"]), 2, False),
    (checks.missing_share("size", at_most=0.25), 0.25, True),
    (checks.missing_share("absent", at_most=0.5), 1, False),
    (checks.distinct_values("kind", at_most=2), 3, False),
    (checks.required_values("kind", ["x", "z"]), 1, False),
    (checks.allowed_values("kind", ["x", "y"]), 1, False),
    (checks.values_between("size", 0, 3), 1, False),
    (checks.positive_minimums(["size"]), 0, False),
    (checks.least_value(["size"], above=-1), 0, True),
    (checks.required_columns(["kind", "absent"]), 1, False),
    (checks.exact_columns(["site", "size", "kind"]), 1, True),
    (checks.numeric_columns(["size", "kind"]), 1, False),
]
RULES = [rule for rule, _, _ in EXPECTED_RESULTS]


def test_each_rule_reports_observed_value(spark):
    results_df = run_checks(frame(spark, SCHEMA, RECORDS), RULES)
    expected = sorted(
        (rule.name, observed, passed) for rule, observed, passed in EXPECTED_RESULTS
    )
    assert rows_of(results_df, "check_name", "observed", "passed") == expected


def test_all_rules_run_in_single_table_scan(spark, warehouse):
    stored_df = warehouse.publish("sizes", frame(spark, SCHEMA, RECORDS))
    assert get_physical_plan(run_checks(stored_df, RULES)).count("FileScan") == 1


def test_warnings_do_not_affect_group_verdict(spark):
    rules = [
        checks.positive_minimums(["size"]),
        checks.no_missing_values(["size"]).as_warning(),
    ]
    results_df = run_checks(frame(spark, SCHEMA, RECORDS), rules, by=["site"])
    assert set(rows_of(results_df, "site", "verdict")) == {("a", True), (None, False)}


def test_empty_table_fails_rules_that_require_values(spark):
    rules = [
        checks.least_value(["size"], 0),
        checks.positive_minimums(["size"]),
        checks.required_values("kind", ["x"]),
    ]
    assert (
        collect_values(run_checks(frame(spark, SCHEMA, []), rules), "passed")
        == [False] * 3
    )


def test_rejects_duplicate_rule_names(spark):
    with pytest.raises(ValueError, match="name of its own"):
        run_checks(spark.range(1), [checks.row_count(1), checks.row_count(2)])


def test_require_columns_validates_presence_and_optional_order(spark):
    df = frame(spark, SCHEMA, [])
    checks.require_columns(df, ["kind", "site"])
    with pytest.raises(QualityError, match="order"):
        checks.require_columns(df, ["kind", "site"], in_order=True)
    with pytest.raises(QualityError, match="absent"):
        checks.require_columns(df, ["absent"])
