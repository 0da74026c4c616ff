"""Split conversations into training windows of whole turns that fit a token budget.

A distributed prefix sum of the turns' token counts splits each conversation into sections of bounded size, so that
a very long conversation is spread across many tasks. Within a section, prefix sums determine the window boundaries.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from petalake.llm.bpe import Tokenizer, make_token_counter
from petalake.llm.chat_template import (
    MARKER_TOKENS,
    TURN_END,
    TURN_START,
    parse_turns,
    turn_content,
    unescape,
)
from petalake.llm.documents import sanitized_text
from petalake.operators.ordered import scan_in_order, sum_before
from petalake.sources.scratch import snapshot

_WINDOW_SCHEMA = (
    "token_offset long, n_repeated long, n_tokens long, over_budget boolean, text string,"
    " loss_spans array<struct<start long, end long>>"
)
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long"
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class WindowBudget:
    """Token limits for building training windows.

    Attributes:
        tokens: Maximum tokens per window, including turn markers.
        history_tokens: Maximum tokens of earlier turns repeated in a window, excluding the system turn.
        section_tokens: Approximate tokens of one conversation handled per task. Windows end at section boundaries.
    """

    tokens: int = 2048
    history_tokens: int = 512
    section_tokens: int = 1 << 18

    def __post_init__(self) -> None:
        if not 0 <= self.history_tokens < self.tokens <= self.section_tokens:
            raise ValueError(
                "The history must be smaller than a window, and a window no larger than a section"
            )


def format_conversations(
    turns_df: DataFrame, tokenizer: Tokenizer, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Return one row per training window from ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``).

    Every turn is new in exactly one window. Later windows begin with ``n_repeated`` turns: the system turn, if the
    conversation starts with one, and as much history as fits. ``loss_spans`` mark the text of new assistant turns as
    half-open code point ranges. ``token_offset``, the token count before the first new turn, orders the windows.
    A turn that does not fit even on its own is kept untruncated, in a window flagged ``over_budget``.

    Null texts and roles become empty strings, and rows with a null ``conv_id`` form one conversation. Null turn
    numbers sort last, ties are broken by role and then by text hash, and duplicate rows are kept as separate turns.
    """
    role = coalesce(col("role").cast("string"), lit(""))
    content = turn_content(role, sanitized_text())
    sort_key = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        role.alias("role"),
        xxhash64(sanitized_text()).alias("text"),
        monotonically_increasing_id().alias("row"),
    )
    rendered_df = turns_df.select(
        "conv_id", sort_key.alias("place"), content.alias("content")
    )
    token_count = (
        make_token_counter(turns_df.sparkSession, tokenizer)(col("content"))
        + MARKER_TOKENS
    )
    staged = snapshot(rendered_df.withColumn("tokens", token_count))
    offsets_df = scan_in_order(
        staged, ["conv_id"], ["place"], token_offset=sum_before(col("tokens"))
    ).drop("place")

    # A turn near the end of a section may be needed as history in the next, and every section needs the system turn.
    first_section = expr(f"token_offset DIV {budget.section_tokens}")
    last_section = expr(
        f"(token_offset + {budget.history_tokens}) DIV {budget.section_tokens}"
    )
    sectioned_df = offsets_df.withColumn(
        "section", explode(sequence(first_section, last_section))
    )
    all_turns_df = sectioned_df.unionByName(_repeated_system_turns(staged.rows, budget))
    return _apply_per_group(
        all_turns_df,
        ["conv_id", "section"],
        partial(_build_windows, budget),
        _WINDOW_SCHEMA,
    )


def compute_conversation_digests(windows_df: DataFrame) -> DataFrame:
    """Compute counts and checksums per conversation from window texts and loss spans alone, to check for data loss.

    ``turns_sha256`` covers each new turn's role and text, both newline-terminated. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text in the loss spans. Hashing is order-dependent, so one task streams each conversation.
    """
    return _apply_per_group(windows_df, ["conv_id"], _compute_digests, _DIGEST_SCHEMA)


def plan_windows(
    lengths: Sequence[int], start: int, capacity: int, max_history: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (first repeated turn, first new turn, exclusive end) for each window, beginning at turn ``start``."""
    offsets = [0, *accumulate(lengths)]
    while start < len(lengths):
        history_start = bisect_left(
            offsets,
            offsets[start] - min(max_history, capacity - lengths[start]),
            hi=start,
        )
        end = max(
            bisect_right(offsets, offsets[history_start] + capacity) - 1, start + 1
        )
        yield history_start, start, end
        start = end


def _repeated_system_turns(turns_df: DataFrame, budget: WindowBudget) -> DataFrame:
    system_content = when(col("place.role") == "system", col("content")).alias(
        "content"
    )
    conversations_df = turns_df.groupBy("conv_id").agg(
        F.min(struct("place", system_content, "tokens")).alias("opening"),
        expr(f"sum(tokens) DIV {budget.section_tokens}").alias("last_section"),
    )
    return conversations_df.where(
        col("opening.content").isNotNull() & (col("last_section") > 0)
    ).select(
        "conv_id",
        "opening.content",
        "opening.tokens",
        lit(0).alias("token_offset"),
        explode(sequence(lit(1), "last_section")).alias("section"),
    )


def _apply_per_group(
    df: DataFrame,
    keys: list[str],
    func: Callable[[Iterator[dict]], Iterable[dict]],
    ddl: str,
) -> DataFrame:
    """Stream each group through ``func`` in ``token_offset`` order and prepend ``conv_id`` to each output row."""
    schema = StructType(
        [
            StructField("conv_id", df.schema["conv_id"].dataType),
            *StructType.fromDDL(ddl),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id", *keys),
        )
        results = (
            {"conv_id": key[0], **result}
            for key, group in groups
            for result in func(group)
        )
        while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, "token_offset")
        .mapInArrow(process_partition, schema)
    )


def _build_windows(budget: WindowBudget, section: Iterator[dict]) -> Iterator[dict]:
    turns = list(section)
    section_offset = turns[0]["section"] * budget.section_tokens
    system = (
        [turns.pop(0)]
        if turns[0]["token_offset"] == 0 and turns[0]["content"].startswith("system\n")
        else []
    )
    if section_offset == 0 and not turns:
        yield _window([], system, budget)
    first_new = sum(turn["token_offset"] < section_offset for turn in turns)
    capacity = budget.tokens - sum(turn["tokens"] for turn in system)
    for start, new_start, end in plan_windows(
        [t["tokens"] for t in turns], first_new, capacity, budget.history_tokens
    ):
        if section_offset == new_start == 0:
            yield _window([], system + turns[:end], budget)
        else:
            yield _window(system + turns[start:new_start], turns[new_start:end], budget)


def _window(
    repeated_turns: list[dict], new_turns: list[dict], budget: WindowBudget
) -> dict:
    rendered_turns = [
        f"{TURN_START}{turn['content']}{TURN_END}\n"
        for turn in repeated_turns + new_turns
    ]
    char_offsets = [0, *accumulate(map(len, rendered_turns))]
    assistant_header = f"{TURN_START}assistant\n"
    token_count = sum(turn["tokens"] for turn in repeated_turns + new_turns)
    return {
        "token_offset": new_turns[0]["token_offset"],
        "n_repeated": len(repeated_turns),
        "n_tokens": token_count,
        "over_budget": token_count > budget.tokens,
        "text": "".join(rendered_turns),
        "loss_spans": [
            {
                "start": char_offsets[i] + len(assistant_header),
                "end": char_offsets[i + 1] - len(TURN_END) - 1,
            }
            for i in range(len(repeated_turns), len(rendered_turns))
            if rendered_turns[i].startswith(assistant_header)
        ],
    }


def _compute_digests(windows: Iterator[dict]) -> Iterator[dict]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in windows:
        for role, text in parse_turns(window["text"])[window["n_repeated"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            counts["loss_chars"] += len(target)
        counts["formatted_chars"] += len(window["text"])
        counts["n_windows"] += 1
    yield {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
