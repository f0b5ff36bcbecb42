"""Shards of near-equal size by sampled splitters.

Rows are put in order of a hashed key.  A sample in which a row appears in
proportion to its size gives the quantiles of the bytes along that order, and
these split the rows into ranges.  Ranges that come out too large are subdivided.
Running sums inside the pieces then place every row to the byte, so no task ever
holds more than one piece and the shards differ by less than their largest row.
Only DataFrame expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.staging import stage

#: Sampled rows per range: a range is then within about an eighth of its quantile.
DRAWS = 64


def row_size(text: Column | str) -> Column:
    """Bytes of a text in UTF-8, plus one for the row itself.  A null has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _order(id_col: str, text_col: str) -> Column:
    """A hash of the text whose low 24 bits come from the id: equal texts lie side by
    side, and a text that fills many ranges can still be split."""
    low = F.lit((1 << 24) - 1).cast("long")
    return F.xxhash64(text_col).bitwiseAND(F.lit(-(1 << 24)).cast("long")).bitwiseOR(F.xxhash64(id_col).bitwiseAND(low))


def _splitters(sizes: DataFrame, total: int, ranges: int) -> list[int]:
    """Keys that cut the rows into ranges of about equal bytes, from a sample of about
    ``ranges * DRAWS`` rows drawn in proportion to their size."""
    chance = F.col("size") * (ranges * DRAWS / total)
    drawn = sizes.select("key", F.floor(chance + F.shiftrightunsigned(F.xxhash64("key", F.lit(1)), 11) / float(1 << 53)).alias("hits"))
    cuts = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    found = drawn.where("hits > 0").agg(F.percentile("key", cuts, F.col("hits"))).first()[0]
    return sorted({int(c) for c in found or []})


def shard_by_size(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text", shard_col: str = "shard",
                  slot_col: str = "slot", ranges_per_shard: int = 16, piece_bytes: int = 64 << 20) -> DataFrame:
    """``docs`` with the shard of each row (from 0) and its place there (from 0, without gaps).

    Write the result partitioned by the shard to get one folder per shard.  Which
    shard a row gets depends on the whole table's contents, not on its partitions.
    Rows without a text or id, and repeated rows, are placed like any other.  Input
    columns named like the two new ones are replaced.  With fewer rows than
    shards some shards stay empty; an empty table stays empty.
    """
    key, size = _order(id_col, text_col), row_size(text_col)
    sizes = stage(docs.select(key.alias("key"), size.alias("size")), "shard-sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 1
    splitters = _splitters(sizes, total, shards * ranges_per_shard)
    cuts = F.array(*[F.lit(c).cast("long") for c in splitters]) if splitters else F.array().cast("array<bigint>")
    in_range = F.size(F.filter(cuts, lambda c: c <= F.col("key")))

    # A range of more than piece_bytes is dealt to as many pieces as it needs.
    measured = {r.range: r.bytes for r in sizes.groupBy(in_range.alias("range")).agg(F.sum("size").alias("bytes")).collect()}
    held_by = [measured.get(i, 0) for i in range(len(splitters) + 1)]
    parts = F.array(*[F.lit(max(1, -(-b // piece_bytes))).cast("long") for b in held_by])
    starts = F.array(*[F.lit(sum(held_by[:i])).cast("long") for i in range(len(held_by))])

    def in_pieces(rows: DataFrame) -> DataFrame:
        ranged = rows.withColumn("range", in_range)
        return ranged.withColumn("part", F.pmod(F.xxhash64("key", F.lit(2)), F.element_at(parts, F.col("range") + 1)))

    along = Window.partitionBy("range").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = in_pieces(sizes).groupBy("range", "part").agg(F.sum("size").alias("bytes"))
    begin = F.element_at(starts, F.col("range") + 1) + F.coalesce(F.sum("bytes").over(along), F.lit(0))
    pieces = stage(pieces.select("range", "part", begin.alias("begin")), "shard-pieces")

    inside = Window.partitionBy("range", "part").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def placed(rows: DataFrame) -> DataFrame:
        """Rows with their shard and their number inside their piece."""
        at = F.col("begin") + F.sum("size").over(inside) - F.col("size")
        found = in_pieces(rows).join(pieces, ["range", "part"])
        return found.select("*", F.floor(at * shards / F.lit(total)).cast("int").alias("shard"), F.row_number().over(inside).alias("number"))

    # A shard takes neighbouring rows of a piece, so its first number there and its rows in
    # earlier pieces give every slot.
    held = placed(sizes).groupBy("shard", "range", "part").agg(F.count("*").alias("rows"), F.min("number").alias("first"))
    earlier = Window.partitionBy("shard").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    held = stage(held.select("shard", "range", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift")), "shard-starts")
    rows = placed(docs.select(F.struct("*").alias("row"), key.alias("key"), size.alias("size"))).join(held, ["shard", "range", "part"])
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in (shard_col.lower(), slot_col.lower())]
    return rows.select(*kept, F.col("shard").alias(shard_col), (F.col("number") + F.col("shift")).cast("long").alias(slot_col))
