"""Distributed aggregation of a fixed-size count table over all documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from petalake.llm.tasks import limit_arrow_batch_size

_PAGE_CELLS = 8192
_PAGE_SCHEMA = "page long, counts binary"


def build_count_table(
    df: DataFrame,
    num_cells: int,
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Accumulate every batch of ``df`` into a zero-initialized table of ``num_cells`` counts using ``add_batch``.

    Each task builds a partial table. These are summed by page on the executors, so the driver collects
    a single table regardless of the number of tasks.
    """
    limit_arrow_batch_size(df.sparkSession)
    shape = (-(-num_cells // _PAGE_CELLS), _PAGE_CELLS)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(shape, dtype=np.int64)
        for batch in batches:
            add_batch(table.ravel()[:num_cells], batch)
        yield from _pages_to_batches(
            {page: table[page] for page in np.flatnonzero(table.any(axis=1))}
        )

    def sum_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages: dict[int, np.ndarray] = defaultdict(
            lambda: np.zeros(_PAGE_CELLS, dtype=np.int64)
        )
        for page, counts in _batches_to_pages(batches):
            pages[page] += counts
        yield from _pages_to_batches(pages)

    totals_df = (
        df.mapInArrow(count_partition, _PAGE_SCHEMA)
        .repartition("page")
        .mapInArrow(sum_pages, _PAGE_SCHEMA)
    )
    totals = np.zeros(shape, dtype=np.int64)
    for page, counts in _batches_to_pages(totals_df.toArrow().to_batches()):
        totals[page] = counts
    return totals.ravel()[:num_cells]


def _pages_to_batches(
    pages: dict[int, np.ndarray], pages_per_batch: int = 32
) -> Iterator[pa.RecordBatch]:
    page_ids = list(pages)
    for start in range(0, len(page_ids), pages_per_batch):
        chunk = page_ids[start : start + pages_per_batch]
        yield pa.record_batch(
            {
                "page": pa.array(chunk, pa.int64()),
                "counts": [pages[page].tobytes() for page in chunk],
            }
        )


def _batches_to_pages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for page, counts in zip(batch["page"].to_pylist(), batch["counts"]):
            yield page, np.frombuffer(counts.as_buffer(), np.int64)
