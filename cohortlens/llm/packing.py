"""Packing tokenized documents into fixed-length training sequences.

Only the histogram of piece lengths is needed to plan the sequences.  The plan
is a configuration linear program (which mixes of lengths fill a sequence, and
how often to use each), solved by multiplicative weights: each round prices the
lengths, a knapsack finds the best mix at those prices, and lengths that it
covers become cheaper.  Each round's share is rounded to whole sequences, until
every piece has its place.
Spark then numbers the pieces of each length and looks their places up.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.staging import stage

#: How byte-level BPE vocabularies of this family cut a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_SPACE = re.compile(rf"[{_SPACE}]{{10000,}}(?![^{_SPACE}])")


@cache
def encoding(ranks_file: str, pattern: str = PATTERN, specials: tuple[tuple[str, int], ...] = (("<|endoftext|>", 50256),)) -> tiktoken.Encoding:
    """A byte-level BPE from a file of base64 tokens and their ranks."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens=dict(specials))


def encode(tokenizer: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a whole text.  A very long run of white space, which the pattern's
    matcher cannot hold, is one piece to it and is merged directly."""
    ids, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        ids += tokenizer.encode(text[at: run.start()], allowed_special="all") + tokenizer._encode_single_piece(run.group())
        at = run.end()
    return ids + tokenizer.encode(text[at:], allowed_special="all")


def token_pieces(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024,
                 end_id: int = 2, keep_ids: bool = False) -> DataFrame:
    """Documents as token pieces of at most ``capacity`` ids, each document closed by
    ``end_id``: ``id_col``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, with
    ``keep_ids``, ``ids`` (little-endian 32-bit).

    Only documents longer than ``capacity`` are cut; all their pieces but the
    first are full.  A null text counts as empty and gives one piece of length 1.
    """
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema([("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
                       + [("ids", pa.binary())] * keep_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(ranks_file)
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array(encode(tokenizer, text.as_py() or ""), "<u4").tobytes() + end
                n = len(ids) // 4
                first = (n - 1) % capacity + 1
                for piece, stop in enumerate(range(first, n + 1, capacity)):
                    start = max(0, stop - capacity) if piece else 0
                    part = ids[4 * start: 4 * stop]
                    rows.append((key, piece, start, stop - start, zlib.crc32(part), part)[: len(schema)])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else
                                             [pa.array([], f.type) for f in schema], schema=schema)

    out = "id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(cut, out).withColumnRenamed("id", id_col)


def best_mix(prices: np.ndarray, capacity: int) -> np.ndarray:
    """The lengths (repeats allowed) that fit in ``capacity`` and are worth most at
    ``prices[length]``: an unbounded knapsack by dynamic programming.  Lengths without
    a price are left out."""
    worth, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    backwards = worth[::-1]
    for room in range(1, capacity + 1):
        value = prices[1: room + 1] + backwards[capacity - room + 1:]
        best = value.argmax()
        worth[room], last[room] = value[best], best + 1
    mix, room = [], capacity
    while room:
        if prices[last[room]] > 0:
            mix.append(last[room])
        room -= last[room]
    return np.array(mix, np.int64)


@dataclass
class Plan:
    """Where the pieces of each length go: run ``i`` holds the pieces of length
    ``length[i]`` numbered from ``first[i]``, ``per[i]`` to a sequence from sequence
    ``sequence[i]`` on, beginning at ``offset[i]``.  Runs are ordered by length and
    first number."""

    length: np.ndarray
    first: np.ndarray
    per: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (self.length << 44) + self.first
        run = np.searchsorted(key, (length << 44) + number, "right") - 1
        at = number - self.first[run]
        return self.sequence[run] + at // self.per[run], self.offset[run] + at % self.per[run] * length


def plan_sequences(counts: np.ndarray, capacity: int, rounds: int = 1500, step: float = 2.0) -> Plan:
    """Plan sequences for ``counts[length]`` pieces of each length up to ``capacity``.

    Prices start a little steeper than length, since few mixes can hold a long piece.
    Each round uses the best mix until one of its lengths is covered by a further share,
    and a length's price falls with the share covered.  The share is chosen so that
    about ``rounds`` rounds cover all lengths, however many pieces there are.
    """
    lengths = np.arange(capacity + 1)
    left, all_of = counts.astype(np.int64), np.maximum(counts, 1)
    share = min(1.0, max(0.02, np.count_nonzero(counts) / rounds))
    chosen = []
    while left.any():
        prices = lengths**1.1 * np.exp(step * left / all_of)
        free, mix, room = left.copy(), np.zeros_like(left), capacity
        while room:  # again where the best mix wants more pieces of a length than are left
            wanted = best_mix(np.where(free > 0, prices, 0.0)[: room + 1], room)
            if not wanted.size:
                break
            given = np.minimum(np.bincount(wanted, minlength=capacity + 1), free)
            mix, free, room = mix + given, free - given, room - int(given @ lengths)
        kinds = np.flatnonzero(mix)
        times = mix[kinds]
        copies = min(int((left[kinds] // times).min()), max(1, int((share * counts[kinds] / times).min())))
        left[kinds] -= copies * times
        chosen.append((kinds, times, copies))
    return _lay_out(chosen)


def _lay_out(chosen: list[tuple[np.ndarray, np.ndarray, int]]) -> Plan:
    """Runs from the lengths of each mix, how often they stand in it, and its copies."""
    runs, given, sequence = [], {}, 0
    for kinds, times, copies in chosen:
        offset = 0
        for length, per in zip(kinds.tolist(), times.tolist()):
            first = given.get(length, 0)
            runs.append((length, first, per, sequence, offset))
            given[length] = first + per * copies
            offset += length * per
        sequence += copies
    columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return Plan(*columns, sequences=sequence)


def pack(pieces: DataFrame, id_col: str = "doc_id", capacity: int = 1024) -> DataFrame:
    """``pieces`` (as from :func:`token_pieces`) with ``sequence_id`` and ``offset``: no
    sequence holds more than ``capacity`` ids, and its pieces follow on without gaps.

    Repeated rows are packed one by one.  An empty table stays empty.
    """
    held = stage(pieces.withColumn("__part", F.pmod(F.xxhash64(id_col, "piece", "ids_crc32"), F.lit(512)).cast("int")), "pieces")
    sizes = stage(held.groupBy("length", "__part").count(), "piece-sizes")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("count")).collect():  # one row per length
        counts[length] = n
    plan = plan_sequences(counts, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.place(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    # Pieces of one length are numbered in 512 parts side by side, each from where the one before ends.
    before = F.sum("count").over(Window.partitionBy("length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("length", "__part", F.coalesce(before, F.lit(0)).alias("__before"))
    row = F.row_number().over(Window.partitionBy("length", "__part").orderBy(id_col, "piece", "ids_crc32"))
    numbered = held.withColumn("__row", row).join(starts, ["length", "__part"])
    placed = numbered.withColumn("__at", place("length", F.col("__before") + F.col("__row") - 1))
    return placed.select(*pieces.columns, "__at.sequence_id", "__at.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed token ids themselves: ``sequence_id`` and ``ids`` (little-endian 32-bit),
    from pieces that were made with ``keep_ids``."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: F.hex(p["ids"]))
    return packed.groupBy("sequence_id").agg(F.unhex(F.array_join(parts, "")).alias("ids"))
