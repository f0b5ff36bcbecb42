"""Exact duplicates through an extendible-hash index on shared files.

A text whose 64-bit hash occurs once has no copy and is never moved.  Of the others
the index holds one entry per distinct text and input batch, keyed by that hash.  Its
directory doubles until no bucket holds more keys than it should; owner tasks then take
whole buckets, follow each key's chain and compare bytes, so a hash collision never
merges different texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.staging import stage

#: Characters that do not count when texts are compared.
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: The directory never has more slots than this, so it may be broadcast.
MAX_DIRECTORY_BITS = 20

#: log2 of the bits that mark repeated hashes: 16 MB, whatever the table's size.
MARK_BITS = 27

_ENTRY = "uid long, id long, entry long, hash long, body binary, sha256 string, n long, length int, best_id long, best_uid long"


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_keys: int = 4096) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``.

    Texts are equal when they are identical without white space (``WHITE_SPACE``);
    null counts as empty, and all empty texts form one group.  The row with the
    longest original text stays, then the smallest id (a null id comes last);
    of rows that repeat an id and text exactly one is ``kept``.  Other columns of
    ``docs`` are not read.  An empty table gives an empty result.

    A text copied a million times reaches its bucket as one entry per input
    batch; the copies themselves stay where they were read.  ``docs`` is read twice
    and must give the same rows both times.
    """
    body = F.translate(F.coalesce(text_col, F.lit("")), WHITE_SPACE, "")
    marks = _repeated(docs.select(F.xxhash64(body).alias("hash")))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.length(text_col), F.lit(0)).alias("length"),
                        F.xxhash64(body).alias("hash"), body.cast("binary").alias("body"))
    entries = stage(texts.mapInArrow(_collapse(marks), _ENTRY), "exact-entries")
    heads = entries.where("body is not null").drop("uid", "id")
    directory, bits = _directory(heads.select("hash"), bucket_keys)
    owned = (heads.withColumn("slot", _slot(bits)).join(F.broadcast(directory), "slot").drop("slot")
             .repartition("bucket").sortWithinPartitions("bucket", "hash"))
    groups = stage(owned.drop("bucket").mapInArrow(_compare_chains, "entry long, keep_id long, keep_uid long, group_size long, sha256 string"), "exact-groups")
    alone = F.col("body").isNull() & F.col("sha256").isNotNull()
    single = entries.where(alone).select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "sha256")
    shared = entries.where(~alone).select("uid", "id", "entry").join(groups, "entry").select(
        "id", "keep_id", "group_size", (F.col("uid") == F.col("keep_uid")).alias("kept"), "sha256")
    return single.union(shared).withColumnsRenamed({"id": id_col, "sha256": "text_sha256"})


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without its exact duplicates, with all its columns.  A row with a
    null id is never dropped; rows that repeat an id are kept or dropped together."""
    found = exact_duplicates(docs, id_col, text_col)
    gone = found.groupBy(id_col).agg(F.max("kept").alias("kept")).where("not kept").select(id_col)
    return docs.join(gone, id_col, "left_anti")


def _repeated(hashes: DataFrame) -> np.ndarray:
    """Bits that mark the hashes of more than one row.  A few others share a bit with one
    of them; their texts are then compared like any that may have a copy."""
    place = F.shiftrightunsigned("hash", 64 - MARK_BITS)
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1), (place % 8).cast("int"))).alias("bits")
    found = hashes.groupBy("hash").count().where("count > 1").groupBy(F.shiftright(place, 3).cast("int").alias("at")).agg(bits).toArrow()
    marks = np.zeros(1 << (MARK_BITS - 3), np.uint8)
    marks[found["at"].to_numpy()] = found["bits"].to_numpy().astype(np.uint8)
    return marks


def _marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes.view(np.uint64) >> np.uint64(64 - MARK_BITS)
    return (marks[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _collapse(marks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Give each row a number of its own and each distinct text of a batch one entry, which
    carries the text only if it may occur again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uid = TaskContext.get().partitionId() << 40
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            texts = batch.column("body").dictionary_encode()
            code = texts.indices.to_numpy()
            length = batch.column("length").to_numpy()
            ids = batch.column("id")
            order = np.lexsort((ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False), -length, code))
            head = order[np.r_[True, np.diff(code[order]) != 0]]  # each text's best row, in the order of the codes
            at = np.full(n, -1)
            at[head] = np.arange(head.size)
            none = at < 0
            take = pa.array(at, mask=none)
            again = pa.array(at, mask=none | ~_marked(marks, batch.column("hash").to_numpy()))
            digests = pa.array([hashlib.sha256(x).hexdigest() for x in texts.dictionary.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([
                pa.array(uid + np.arange(n)), ids, pa.array(uid + head[code]), batch.column("hash"), texts.dictionary.take(again), digests.take(take),
                pa.array(np.bincount(code)).take(take), pa.array(length, mask=none), ids, pa.array(uid + np.arange(n))],
                names=[x.split()[0] for x in _ENTRY.split(", ")])
            uid += n
    return run


def _slot(bits: int) -> Column:
    """The leading bits of a hash: its place in the directory."""
    return F.shiftrightunsigned("hash", 64 - bits).cast("int")


def _directory(hashes: DataFrame, bucket_keys: int) -> tuple[DataFrame, int]:
    """``(slot, bucket)`` and the number of leading hash bits that make a slot.

    The directory doubles while a bucket holds more than ``bucket_keys`` distinct
    hashes (or the square root of their number, if that is more); a bucket that
    holds fewer keeps its shorter prefix, and so owns several slots."""
    keys = stage(hashes.distinct(), "exact-hashes")
    total = keys.count()
    most = max(bucket_keys, int(total**0.5))
    bits = max(1, int(np.ceil(np.log2(max(1, total) / most))) + 1)
    while True:
        bits = min(bits, MAX_DIRECTORY_BITS)
        counts = np.zeros(1 << bits, np.int64)
        for s, n in keys.groupBy(_slot(bits).alias("slot")).count().collect():
            counts[s] = n
        if counts.max() <= most or bits == MAX_DIRECTORY_BITS:
            break
        bits += 1
    bucket = np.arange(1 << bits)
    for depth in range(bits - 1, -1, -1):  # join neighbours that fit in one bucket
        width = 1 << (bits - depth)
        fits = counts.reshape(-1, width).sum(1) <= most
        bucket = np.where(np.repeat(fits, width), np.repeat(bucket[::width], width), bucket)
    rows = [(int(s), int(b)) for s, b in enumerate(bucket)]
    return hashes.sparkSession.createDataFrame(rows, "slot int, bucket int"), bits


def _compare_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per hash, a chain of distinct texts; entries of equal bytes form one group."""
    key, chain = None, []
    out: list[tuple] = []

    def close() -> None:
        for _, sha, n, best, members in chain:
            out.extend((m, best[2], best[3], n, sha) for m in members)

    def batch() -> pa.RecordBatch:
        columns = list(zip(*out)) or [()] * 5
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.string()])],
                                          names=["entry", "keep_id", "keep_uid", "group_size", "sha256"])

    for b in batches:
        names = ("hash", "body", "sha256", "n", "length", "best_id", "best_uid", "entry")
        for h, body, sha, n, length, best_id, best_uid, entry in zip(*(b.column(c).to_pylist() for c in names)):
            if h != key:
                close()
                key, chain = h, []
            rank = (-length, best_id is None, best_id, best_uid)
            for link in chain:
                if link[0] == body:
                    link[2] += n
                    link[3] = _first(link[3], rank)
                    link[4].append(entry)
                    break
            else:
                chain.append([body, sha, n, rank, [entry]])
        yield batch()
    close()
    yield batch()


def _first(a: tuple, b: tuple) -> tuple:
    """The smaller rank; ids are compared only if both are known."""
    if a[:2] != b[:2] or a[1]:
        return min(a, b, key=lambda r: (*r[:2], r[3]))
    return min(a, b)
