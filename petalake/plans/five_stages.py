"""Pipeline from landing files to predictions: bronze, silver, gold, training and inference for one target."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql.functions import col

from petalake.layers.bronze import ingest
from petalake.layers.gold import build_gold
from petalake.layers.silver import build_silver
from petalake.models.forest import ForestParams
from petalake.models.inference import run_inference
from petalake.models.store import MODEL_NAME, ModelStore, new_run_id
from petalake.models.training import train_model
from petalake.monitoring.monitor import Monitor
from petalake.quality import rules
from petalake.sources.warehouse import Warehouse

TARGETS = ("dev", "prod")

# Maximum retries per stage, listed in execution order.
RETRIES = {"bronze": 1, "silver": 2, "gold": 2, "training": 2, "inference": 2}

SUCCESS = "Success"
FAILED = "Failed"
SKIPPED = "Skipped"

# Only an insufficient row count fails the run; all other checks are warnings.
_FILE_RULES = tuple(rule.as_warning() for rule in rules.DELIVERY_RULES)
_SILVER_RULES = (
    rules.NO_MISSING_CELLS.as_warning(),
    rules.POSITIVE_MEASURES.as_warning(),
    rules.MIN_ROW_COUNT_RULE,
)
_GOLD_RULES = tuple(rule.as_warning() for rule in rules.GOLD_RULES)


class StageResult(NamedTuple):
    """Outcome of a stage. ``row_count`` is the number of rows published, or the test set size for training."""

    stage: str
    position: int
    status: str
    row_count: int | None = None
    accuracy: float | None = None
    error: Exception | None = None


class _StageMetrics(NamedTuple):
    row_count: int
    accuracy: float | None = None


class FiveStagePipeline:
    """Pipeline for one target environment. Every output table is prefixed with the target name.

    Each stage reads the published output of the previous one, so any stage can also run on its own. The
    warehouse must provide the ``landing_files`` and ``scoring_samples`` inputs.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        run_time: datetime,
        target: str = "dev",
        params: ForestParams = ForestParams(),
        model_name: str = MODEL_NAME,
    ):
        if target not in TARGETS:
            raise ValueError(f"The target must be one of {TARGETS}, not {target!r}")
        self.warehouse = warehouse
        self.target = target
        self.params = params
        self.monitor = Monitor(warehouse, environment=target)
        self.store = ModelStore(warehouse, prefix=f"{target}_")
        self._of_model = {
            "run_time": run_time,
            "model_name": model_name,
            "store": self.store,
            "monitor": self.monitor,
        }

    def run(self, only_stage: str | None = None) -> list[StageResult]:
        """Run all stages or ``only_stage``. If a stage exhausts its retries, return its error and skip later stages."""
        stages = {
            "bronze": self._bronze,
            "silver": self._silver,
            "gold": self._gold,
            # All attempts share one run ID, so a retry completes the existing run instead of creating another.
            "training": partial(self._training, new_run_id()),
            "inference": self._inference,
        }
        if only_stage not in (None, *stages):
            raise ValueError(
                f"The stage must be one of {tuple(stages)}, not {only_stage!r}"
            )
        results: list[StageResult] = []
        for position, (stage, stage_fn) in enumerate(stages.items(), start=1):
            if only_stage in (None, stage):
                upstream_failed = any(result.status == FAILED for result in results)
                results.append(
                    StageResult(stage, position, SKIPPED)
                    if upstream_failed
                    else _run_with_retries(stage, position, stage_fn)
                )
        return results

    def _bronze(self) -> _StageMetrics:
        df = ingest(
            self.warehouse,
            target=self._table("bronze"),
            rules=_FILE_RULES,
            min_rows=1,
            monitor=self.monitor,
        )
        return _StageMetrics(df.count())

    def _silver(self) -> _StageMetrics:
        tables = (self._table("bronze"), self._table("silver"))
        df = build_silver(
            self.warehouse,
            *tables,
            rules=_SILVER_RULES,
            strict=True,
            monitor=self.monitor,
        )
        return _StageMetrics(df.count())

    def _gold(self) -> _StageMetrics:
        tables = (self._table("silver"), self._table("gold"))
        return _StageMetrics(
            build_gold(
                self.warehouse, *tables, rules=_GOLD_RULES, monitor=self.monitor
            ).count()
        )

    def _training(self, run_id: str) -> _StageMetrics:
        tables = (self._table("silver"), self._table("model_stats"))
        model_stats = train_model(
            self.warehouse, *tables, params=self.params, run_id=run_id, **self._of_model
        ).first()
        return _StageMetrics(model_stats.test_rows, model_stats.accuracy)

    def _inference(self) -> _StageMetrics:
        predictions_df = run_inference(
            self.warehouse, target=self._table("inference_results"), **self._of_model
        )
        return _StageMetrics(
            predictions_df.where(col("predicted_class").isNotNull()).count()
        )

    def _table(self, name: str) -> str:
        return f"{self.target}_{name}"


def _run_with_retries(
    stage: str, position: int, stage_fn: Callable[[], _StageMetrics]
) -> StageResult:
    for _ in range(1 + RETRIES[stage]):
        try:
            return StageResult(stage, position, SUCCESS, *stage_fn())
        except Exception as error:
            failure = StageResult(stage, position, FAILED, error=error)
    return failure
