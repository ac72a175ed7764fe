"""Pack examples into training sequences under multiple capacity limits.

An example consumes tokens, one segment and loss tokens. Sequences are filled using the dot-product heuristic for
vector bin packing (Panigrahy, Talwar, Uyeda and Wieder, 2011): among the pieces that fit, pick the one whose demand
vector best aligns with the remaining capacity. Each task tokenizes and packs its own partition, one bounded pool at
a time, so tokens are never shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    floor,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cytoloom.llm.frames import stored
from cytoloom.llm.tokenizing import SharedTokenizer
from cytoloom.llm.words import split_batches

_PIECES_PER_POOL = 2048
_PIECE_SCHEMA = pa.schema(
    {
        "example_id": pa.int64(),
        "example_tokens": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "loss_tokens": pa.int64(),
        "ids": pa.binary(),
        "loss_mask": pa.binary(),
        "phase": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)


class Example(NamedTuple):
    """Token ``ids`` and their loss mask, ``bears_loss``. Only examples of the same ``phase`` share a sequence."""

    example_id: int | None
    ids: np.ndarray
    bears_loss: np.ndarray
    phase: int | None = 0


class SequenceLimits(NamedTuple):
    """Capacity limits for a single sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


def pack(
    df: DataFrame,
    read_examples: Callable[[Iterable[pa.RecordBatch]], Iterable[Example]],
    limits: SequenceLimits,
) -> DataFrame:
    """Pack the examples that ``read_examples`` yields from each partition's batches, returning one row per piece.

    An example is split only if it exceeds a limit on its own, and one without tokens yields no pieces. Each piece
    has ``example_id``, ``example_tokens``, ``start`` within the example, ``length``, ``loss_tokens``, ``ids``
    (32-bit little-endian), ``loss_mask`` (one bit per token, most significant first), ``phase``, ``sequence_id``
    and ``offset``. A task retried on the same rows produces the same sequences.
    """
    if min(limits) < 1:
        raise ValueError("Every limit must be at least 1.")

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            piece
            for example in read_examples(batches)
            for piece in _split_example(example, limits)
        )
        sequences = (
            seq
            for _, group in groupby(pieces, itemgetter("phase"))
            for seq in _pack_sequences(group, limits)
        )
        output_rows = []
        for sequence_id, sequence in enumerate(
            sequences, TaskContext.get().partitionId() << 33
        ):
            offset = 0
            for piece in sequence:
                output_rows.append(
                    piece | {"sequence_id": sequence_id, "offset": offset}
                )
                offset += piece["length"]
            if len(output_rows) >= _PIECES_PER_POOL // 4:
                yield pa.RecordBatch.from_pylist(output_rows, _PIECE_SCHEMA)
                output_rows = []
        yield pa.RecordBatch.from_pylist(output_rows, _PIECE_SCHEMA)

    return df.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))


def pack_documents(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    limits: SequenceLimits = SequenceLimits(),
    eos_id: int = 1,
    phase: Column | int = 0,
) -> DataFrame:
    """:func:`pack` each ``text`` plus ``eos_id`` as an example keyed by ``doc_id``. All tokens contribute to the loss.

    ``phase`` can label long runs of rows that must be packed separately, such as curriculum stages.

    A null or empty text becomes just ``eos_id``, and a very long one is split into full sequences and a remainder.
    Every row is packed, even if its id is null or duplicated; ties between pieces are broken by input order. Other
    columns are ignored, and empty input returns no pieces.
    """

    def tokenize_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[Example]:
        for batch in split_batches(batches):
            encode = tokenizer.encoder()
            for row in batch.to_pylist():
                ids = np.append(encode(row["text"] or ""), np.uint32(eos_id))
                yield Example(row["doc_id"], ids, np.ones(len(ids), bool), row["phase"])

    return pack(
        docs.select(col("doc_id").cast("long"), "text", lit(phase).alias("phase")),
        tokenize_documents,
        limits,
    )


def pack_conversations(
    turns: DataFrame,
    tokenizer: SharedTokenizer,
    limits: SequenceLimits = SequenceLimits(loss_tokens=1536),
    eos_id: int = 1,
    loss_role: str = "assistant",
    max_turns: int = 1024,
) -> DataFrame:
    """:func:`pack` instruction data with the columns ``conv_id``, ``turn``, ``role`` and ``text``.

    An example is a conversation's turns in order, each followed by ``eos_id``; only ``loss_role`` turns contribute
    to the loss. A new example starts every ``max_turns`` turn numbers and, where numbers repeat, about every
    ``max_turns`` rows. Turns with the same number are ordered by role and text, and duplicate rows are dropped. A
    turn with a null ``conv_id`` or ``turn`` is its own example. A null text is treated as empty, and a turn with a
    null role is excluded from the loss.
    """

    def tokenize_conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[Example]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            encode = tokenizer.encoder()
            ids = [
                np.append(encode(turn["text"] or ""), np.uint32(eos_id))
                for turn in row["turns"]
            ]
            turn_loss_mask = [turn["role"] == loss_role for turn in row["turns"]]
            yield Example(
                row["conv_id"],
                np.concatenate(ids),
                np.repeat(turn_loss_mask, list(map(len, ids))),
            )

    example_keys = ["conv_id", "stretch", "part"]
    grouped_turns = _partition_turns(turns, max_turns).groupBy(*example_keys)
    examples = grouped_turns.agg(
        sort_array(collect_list(struct("turn", "role", "text"))).alias("turns")
    )
    return pack(
        examples.sortWithinPartitions(*example_keys), tokenize_conversations, limits
    )


def dot_product_bins(demands: np.ndarray, capacity: np.ndarray) -> Iterator[list[int]]:
    """Yield the item indices of each bin. ``demands`` has one row per resource and one column per item."""
    relative_demands = demands / capacity[:, None]
    # Weight each resource by its mean demand, so that scarcer resources count more.
    weighted_demands = (
        relative_demands * (relative_demands.mean(axis=1) / capacity)[:, None]
    )
    unassigned = np.ones(demands.shape[1], bool)
    while unassigned.any():
        remaining_capacity, items = capacity.copy(), []
        while (
            fits := unassigned & (demands <= remaining_capacity[:, None]).all(axis=0)
        ).any():
            best_item = int(np.argmax(remaining_capacity @ weighted_demands * fits))
            remaining_capacity -= demands[:, best_item]
            unassigned[best_item] = False
            items.append(best_item)
        yield items


def _partition_turns(turns: DataFrame, max_turns: int) -> DataFrame:
    """Deduplicate turns and add ``stretch`` (a range of turn numbers) and ``part`` (a chunk of that range's rows).

    The window runs over counts only, so no task has to collect all the rows. Rows with the same turn number are
    hashed to positions within the range given by that number's cumulative count.
    """
    df = turns.select(col("conv_id").cast("long"), "turn", "role", "text")
    turn_keys = ["conv_id", "turn"]
    row_hash = xxhash64("turn", "role", "text")
    turn_range = coalesce(
        when(col("conv_id").isNotNull(), floor(col("turn") / max_turns)), row_hash
    )
    grouped_turns = df.dropna(subset=turn_keys).groupBy(
        *turn_keys, turn_range.alias("stretch")
    )
    counts = grouped_turns.agg(count_distinct(row_hash).alias("n"))
    running_count = F.sum("n").over(
        Window.partitionBy("conv_id", "stretch").orderBy("turn")
    )
    overflow = stored(
        counts.select(*turn_keys, "n", running_count.alias("so_far")).where(
            col("so_far") > max_turns
        )
    )
    part = zeroifnull(floor((col("so_far") - 1 - pmod(row_hash, col("n"))) / max_turns))
    return (
        df.distinct()
        .join(overflow, turn_keys, "left")
        .withColumns({"stretch": turn_range, "part": part})
    )


def _split_example(example: Example, limits: SequenceLimits) -> Iterator[dict]:
    example_id, ids, loss_mask, phase = example
    start = 0
    while start < len(ids):
        stop = min(start + limits.tokens, len(ids))
        if np.count_nonzero(loss_mask[start:stop]) > limits.loss_tokens:
            stop = start + int(
                np.flatnonzero(loss_mask[start:stop])[limits.loss_tokens]
            )
        yield {
            "example_id": example_id,
            "example_tokens": len(ids),
            "start": start,
            "length": stop - start,
            "loss_tokens": np.count_nonzero(loss_mask[start:stop]),
            "ids": ids[start:stop].astype("<u4", copy=False).tobytes(),
            "loss_mask": np.packbits(loss_mask[start:stop]).tobytes(),
            "phase": phase,
        }
        start = stop


def _pack_sequences(
    pieces: Iterable[dict], limits: SequenceLimits
) -> Iterator[list[dict]]:
    """Pack one pool at a time. A pool's last sequence is its least full, so its pieces carry over to the next pool."""

    def pack_pool(pool: list[dict]) -> list[list[dict]]:
        demands = np.array(
            [(piece["length"], 1, piece["loss_tokens"]) for piece in pool], float
        ).T.copy()
        return [
            [pool[item] for item in items]
            for items in dot_product_bins(demands, np.array(limits, float))
        ]

    pool = []
    for piece in pieces:
        pool.append(piece)
        if len(pool) >= _PIECES_PER_POOL + min(limits.segments, limits.tokens):
            *completed, pool = pack_pool(pool)
            yield from completed
    if pool:
        yield from pack_pool(pool)
