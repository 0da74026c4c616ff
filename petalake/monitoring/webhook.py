"""Delivery of stored alert cards to a chat webhook."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from petalake.monitoring import posting
from petalake.monitoring.cards import build_alert_cards
from petalake.monitoring.monitor import Monitor
from petalake.operators.merge import upsert
from petalake.operators.ordered import position, scan_summary
from petalake.schemas import INT, LONG, STRING, build_schema
from petalake.settings import Settings
from petalake.sources.inputs import conform_to_schema
from petalake.sources.scratch import scratch_scope, snapshot
from petalake.sources.tables import Table
from petalake.sources.warehouse import Warehouse

# Serialize the module with the tasks so that the library need not be installed on the executors.
cloudpickle.register_pickle_by_value(posting)

DELIVERY_SCHEMA = build_schema(
    call_id=LONG, outcome=STRING, status_code=INT, error=STRING
)

CONNECTIONS = 8
CARDS_PER_CHUNK = 10_000


@scratch_scope()
def deliver_cards(
    cards: DataFrame,
    ledger: Table,
    url: str | None,
    *,
    timeout_seconds: float = posting.TIMEOUT_SECONDS,
    connections: int = CONNECTIONS,
    cards_per_chunk: int = CARDS_PER_CHUNK,
    post: posting.PostFunction | None = None,
) -> DataFrame:
    """Post the cards not marked as delivered in ``ledger``, upsert the outcomes, and return the ledger.

    Failed requests are recorded and retried on the next run; they never fail the job. Without a
    URL nothing is sent. ``connections`` limits concurrent requests to the webhook. The ledger is committed
    after every chunk, so an interruption or a lost executor resends at most one chunk. Each request
    carries its call ID as an idempotency key so that the receiver can deduplicate resent cards.
    """
    pending_cards = cards.select("call_id", "payload")
    if ledger.exists():
        pending_cards = pending_cards.join(
            ledger.read().where(col("outcome") == posting.DELIVERED), "call_id", "anti"
        )
    if not url:
        upsert(
            ledger,
            conform_to_schema(
                pending_cards.withColumn("outcome", lit(posting.NOT_CONFIGURED)),
                DELIVERY_SCHEMA,
            ),
            ["call_id"],
        )
        return ledger.read()

    post_fn = post or posting.WebhookClient()
    queue = snapshot(
        scan_summary(snapshot(pending_cards), [], ["call_id"], place=position())
    )
    for offset in range(0, max(queue.row_count, 1), cards_per_chunk):
        chunk = queue.rows.where(
            col("place").between(offset + 1, offset + cards_per_chunk)
        )
        outcomes = chunk.repartition(connections, "call_id").mapInPandas(
            lambda batches: posting.post_batches(
                batches, url, timeout_seconds, post_fn
            ),
            DELIVERY_SCHEMA,
        )
        # Evaluating the outcomes posts the cards as a side effect; upsert evaluates its input only once.
        upsert(ledger, outcomes, ["call_id"])
    return ledger.read()


def deliver_job_events(warehouse: Warehouse) -> DataFrame:
    """Deliver cards for the warehouse's own job events that did not reach the webhook when they occurred."""
    cards = build_alert_cards(Monitor(warehouse).unposted_calls())
    return deliver_cards(
        cards,
        warehouse.table("job_event_deliveries"),
        Settings.of(warehouse.spark).webhook_url,
    )
