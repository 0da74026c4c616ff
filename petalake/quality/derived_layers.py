"""Validate bronze and its derived silver and gold layers together, in a single scan when the rules allow."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from petalake.layers.gold import species_aggregates, species_summary
from petalake.layers.silver import clean_rows, is_clean
from petalake.operators.checks import Rule
from petalake.quality.rules import AVERAGE_COLUMNS
from petalake.schemas import LABEL
from petalake.sources.scratch import snapshot

LayerRules = Mapping[str, Sequence[Rule]]


def prepare_layer_checks(
    bronze_df: DataFrame, rules: LayerRules
) -> tuple[dict[str, DataFrame], LayerRules]:
    """Return a DataFrame and rules per layer that are equivalent to evaluating ``rules`` on the layer itself.

    If every bronze and silver rule can be computed from partial aggregates, the DataFrames are views of one aggregate
    grouped by species and ``is_clean``. Otherwise they are the full layers, each requiring its own scan.
    """
    row_layer_rules = {
        layer: layer_rules
        for layer, layer_rules in rules.items()
        if layer in ("bronze", "silver")
    }
    if not all(
        rule.merge or rule.only_reads == LABEL
        for layer_rules in row_layer_rules.values()
        for rule in layer_rules
    ):
        return {
            "bronze": bronze_df,
            "silver": clean_rows(bronze_df),
            "gold": species_summary(clean_rows(bronze_df)),
        }, rules

    def to_merge_rule(layer: str, rule: Rule) -> Rule:
        return (
            replace(rule, figure=lambda _: rule.merge(col(f"{layer}_{rule.name}")))
            if rule.merge
            else rule
        )

    partial_metrics = (
        rule.figure(bronze_df.schema).alias(f"{layer}_{rule.name}")
        for layer, layer_rules in row_layer_rules.items()
        for rule in layer_rules
        if rule.merge
    )
    partials_df = snapshot(
        bronze_df.groupBy(LABEL, is_clean().alias("is_clean")).agg(
            *species_aggregates(), *partial_metrics
        )
    ).rows
    clean_df = partials_df.where("is_clean")
    layer_dfs = {
        "bronze": partials_df,
        "silver": clean_df,
        "gold": clean_df.select(LABEL, *AVERAGE_COLUMNS, "count_records"),
    }
    return layer_dfs, {
        **rules,
        **{
            layer: [to_merge_rule(layer, rule) for rule in layer_rules]
            for layer, layer_rules in row_layer_rules.items()
        },
    }
