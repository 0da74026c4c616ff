"""Default data quality rules for each layer. Every job accepts its rules as an argument."""

from __future__ import annotations

from collections.abc import Sequence

from petalake.operators import checks
from petalake.operators.checks import Rule
from petalake.schemas import FLOWER_COLUMNS, LABEL, MEASUREMENTS, MEASURES, SPECIES

# Thresholds for a valid delivery.
DELIVERY_ROW_RANGE = (100, 200)
ROWS_PER_SPECIES = (40, 60)
MIN_CLEAN_ROWS = 100
MAX_MISSING_SHARE = 0.05

AVERAGE_COLUMNS = tuple(f"avg_{measure}" for measure in MEASURES)

DELIVERY_SIZE = checks.row_count(*DELIVERY_ROW_RANGE)
MIN_ROW_COUNT_RULE = checks.row_count(at_least=MIN_CLEAN_ROWS)
ONE_ROW_PER_SPECIES = checks.row_count(len(SPECIES), len(SPECIES))
NO_MISSING_CELLS = checks.no_missing_values(FLOWER_COLUMNS)
THREE_SPECIES = checks.distinct_values(LABEL, len(SPECIES), len(SPECIES))
EXPECTED_SPECIES = checks.required_values(LABEL, SPECIES)
POSITIVE_MEASURES = checks.positive_minimums(MEASURES)

DELIVERY_RULES = (
    DELIVERY_SIZE,
    NO_MISSING_CELLS.as_warning(),
    THREE_SPECIES,
    POSITIVE_MEASURES,
)

SILVER_RULES = (NO_MISSING_CELLS, POSITIVE_MEASURES, MIN_ROW_COUNT_RULE)

# Data contract for consumers of the full bronze table.
ACCEPTANCE_RULES = (
    MIN_ROW_COUNT_RULE,
    checks.required_columns(FLOWER_COLUMNS),
    checks.numeric_columns(MEASURES),
    *(checks.missing_share(column, MAX_MISSING_SHARE) for column in FLOWER_COLUMNS),
    checks.exact_columns(MEASUREMENTS.names).as_warning(),
    checks.allowed_values(LABEL, SPECIES).as_warning(),
)

TRAINING_RULES = (
    checks.row_count(at_least=1).named("not_empty"),
    checks.required_columns(FLOWER_COLUMNS),
    NO_MISSING_CELLS.named("no_missing"),
    checks.distinct_values(LABEL, at_least=2).named("enough_classes"),
)


def build_gold_rules(
    rows_per_species: tuple[int, int] = ROWS_PER_SPECIES,
) -> tuple[Rule, ...]:
    """Build the gold rules: one row per expected species, with a record count in range and positive averages."""
    count_range_rule = checks.values_between("count_records", *rows_per_species)
    return (
        ONE_ROW_PER_SPECIES,
        EXPECTED_SPECIES,
        count_range_rule,
        checks.positive_minimums(AVERAGE_COLUMNS),
    )


GOLD_RULES = build_gold_rules()


def _build_positive_min_rule(columns: Sequence[str]) -> Rule:
    return checks.least_value(columns, above=0).named("min_measure")


# Bronze may contain missing values, which silver drops. Unexpected labels are warnings in silver but errors in gold.
LAYER_RULES = {
    "bronze": (
        MIN_ROW_COUNT_RULE,
        NO_MISSING_CELLS.as_warning(),
        THREE_SPECIES,
        EXPECTED_SPECIES,
        _build_positive_min_rule(MEASURES),
    ),
    "silver": (
        MIN_ROW_COUNT_RULE,
        NO_MISSING_CELLS,
        THREE_SPECIES.as_warning(),
        EXPECTED_SPECIES.as_warning(),
        _build_positive_min_rule(MEASURES),
    ),
    "gold": (
        ONE_ROW_PER_SPECIES,
        checks.no_missing_values((*AVERAGE_COLUMNS, LABEL)),
        THREE_SPECIES,
        EXPECTED_SPECIES,
        _build_positive_min_rule(AVERAGE_COLUMNS),
    ),
}
