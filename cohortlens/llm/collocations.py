"""Phrases whose words belong together, mined by set-oriented joins.

The occurrences of all phrases of one length form a relation, kept sorted by place
and written to the shared folder.  Joining it with itself at the next place of the
same piece of text gives the phrases that are one word longer; they are counted by
group, and only occurrences of frequent ones are joined again.  A document's
occurrences stay together in one row, so these joins move no data; only counts do.

The semi-join with the frequent phrases uses a bitmap of fixed size in place of their
growing table.  It may let a rare phrase through, which is then counted like any
other, so the counts are exact.  Phrases are told apart by 64-bit hashes.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.staging import stage
from cohortlens.llm.word_hashes import HashCache, mix

#: Characters that end a piece; spaces and tabs separate words inside it.
BREAKS = rb".,;:!?\x0a-\x0d"
TOKEN = re.compile(rb"[^ \t%b]+|[%b]" % (BREAKS, BREAKS))
BREAK = re.compile(rb"[%b]" % BREAKS)

#: Bytes of text that are looked at together.
CHUNK = 4 << 20

#: Documents whose occurrences are joined and counted at once.
DOCUMENTS = 2000

#: log2 of the bitmap's bits: 16 MB.
BITMAP = 27

OCCURRENCES = "at array<int>, phrase array<long>"
COUNTS = "left long, right long, n long"


class _Keys(HashCache):
    """Hash of a word; 0 for a character that ends a piece."""

    def __missing__(self, token: bytes) -> int:
        if BREAK.match(token):
            self[token] = 0
            return 0
        return super().__missing__(token)


KEYS = _Keys()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[int], list[bytes], np.ndarray]]:
    """Language, first token of each text, tokens and their keys, for texts of one language."""
    texts, size = defaultdict(list), 0

    def read():
        for lang, found in texts.items():
            tokens, starts = [], [0]
            for text in found:
                tokens += TOKEN.findall(text.lower())  # lowers A-Z only
                starts.append(len(tokens))
            keys = KEYS.array(tokens)
            salt = KEYS[b" " + lang.encode()]  # no word holds a space, so no word's key equals the salt and turns into 0
            yield lang, starts, tokens, np.where(keys == 0, keys, mix(keys, salt))

    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            texts[lang.as_py()].append(text.as_py())
            size += len(texts[lang.as_py()][-1]) + 1
            if size >= CHUNK:
                yield from read()
                texts.clear()
                size = 0
    yield from read()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, _, tokens, keys in _chunks(batches):
        found, first, n = np.unique(keys, return_index=True, return_counts=True)
        words = found != 0
        yield pa.RecordBatch.from_arrays([
            pa.array([lang] * words.sum(), pa.string()), pa.array([tokens[i].decode() for i in first[words]], pa.string()),
            pa.array(found[words].view(np.int64)), pa.array(n[words])], ["lang", "word", "phrase", "n"])


def _lists(starts: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    offsets = pa.array(starts.astype(np.int32))
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(c)) for c in columns], ["at", "phrase"])


def _kept(starts: np.ndarray, at: np.ndarray, phrases: np.ndarray, frequent: np.ndarray) -> pa.RecordBatch:
    """Occurrences of frequent phrases, still one row per document."""
    place = phrases >> np.uint64(64 - BITMAP)
    keep = (frequent[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
    before = np.concatenate([[0], np.cumsum(keep)])
    return _lists(before[starts], at[keep].astype(np.int32), phrases[keep].view(np.int64))


def _locate_words(frequent: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, starts, _, keys in _chunks(batches):
            starts = np.array(starts)
            at = np.arange(len(keys)) - np.repeat(starts[:-1], np.diff(starts))
            words = keys != 0
            before = np.concatenate([[0], np.cumsum(words)])
            yield _kept(before[starts], at[words], keys[words], frequent)
    return run


def _longer(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a phrase from those of all but its last and all but its first word."""
    return mix(mix(left, 0x5BD1) + right, 0x1B87)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), DOCUMENTS):
            yield batch.slice(i, DOCUMENTS)


def _joined(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of occurrences at neighbouring places of a document: the first pair of each
    document, the places, and the two phrases."""
    starts = batch.column(0).offsets.to_numpy()
    starts = starts - starts[0]
    at, phrases = (batch.column(i).flatten().to_numpy() for i in (0, 1))
    row = np.repeat(np.arange(len(batch)), np.diff(starts))
    first = np.flatnonzero((at[1:] == at[:-1] + 1) & (row[1:] == row[:-1]))
    phrases = phrases.view(np.uint64)
    return np.searchsorted(first, starts), at[first], phrases[first], phrases[first + 1]


def _count_longer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        _, _, left, right = _joined(batch)
        _, first, n = np.unique(_longer(left, right), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(left[first].view(np.int64)), pa.array(right[first].view(np.int64)), pa.array(n)], ["left", "right", "n"])


def _locate_longer(frequent: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            starts, at, left, right = _joined(batch)
            yield _kept(starts, at, _longer(left, right), frequent)
    return run


def _with_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = (batch.column(i).to_numpy().view(np.uint64) for i in (0, 1))
        yield batch.append_column("phrase", pa.array(_longer(left, right).view(np.int64)))


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """The frequent phrases' hashes as a bitmap; at most its own size reaches the driver."""
    place = F.shiftrightunsigned("phrase", 64 - BITMAP)
    bytes_ = phrases.groupBy(F.shiftright(place, 3).cast("int").alias("at")).agg(
        F.bit_or(F.pow(F.lit(2.0), place % 8).cast("short")).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITMAP - 3), np.uint8)
    bitmap[bytes_["at"].to_numpy()] = bytes_["bits"].to_numpy().astype(np.uint8)
    return bitmap


def frequent_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", longest: int = 4, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words with at least ``least`` occurrences per
    language (``lang``, ``phrase``, ``words``, ``f``), and the number of words per
    language (``lang``, ``n``)."""
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).cast("string").alias("lang"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    counts = stage(texts.mapInArrow(_count_words, "lang string, word string, phrase long, n long")
                   .groupBy("lang", "word", "phrase").agg(F.sum("n").alias("f")), "word-counts")
    shorter = stage(counts.where(F.col("f") >= least).select("phrase", "lang", F.col("word").alias("name"), F.lit(1).alias("words"), "f"), "frequent-phrases")
    found = shorter
    places = stage(texts.mapInArrow(_locate_words(_bitmap(shorter)), OCCURRENCES), "occurrences")
    for words in range(2, longest + 1):
        groups = places.mapInArrow(_count_longer, COUNTS).groupBy("left", "right").agg(F.sum("n").alias("f")).where(F.col("f") >= least)
        groups = groups.mapInArrow(_with_hash, "left long, right long, f long, phrase long")
        left = shorter.select(F.col("phrase").alias("left"), "lang", F.col("name").alias("start"))
        right = shorter.select(F.col("phrase").alias("right"), F.substring_index("name", " ", -1).alias("end"))
        shorter = stage(groups.join(left, "left").join(right, "right").select(
            "phrase", "lang", F.concat_ws(" ", "start", "end").alias("name"), F.lit(words).alias("words"), "f"), "frequent-phrases")
        found = found.union(shorter)
        if words < longest:
            places = stage(places.mapInArrow(_locate_longer(_bitmap(shorter)), OCCURRENCES), "occurrences")
    return found.select("lang", F.col("name").alias("phrase"), "words", "f"), counts.groupBy("lang").agg(F.sum("f").alias("n"))


def _part(words: Column, start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", longest: int = 4, least: int = 30, inside: int = 80,
                 top: int | None = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words per language whose words are found
    together most (all for None).

    A text is lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line breaks, and a
    phrase lies within one piece.  Cut in two, a phrase with ``a`` occurrences scores
    ``floor(2000000 * a / (l + r))``, where ``l`` and ``r`` count its parts; the cut with the
    lowest score holds, of ties the first.  A phrase inside a longer one that has at
    least ``inside`` percent of its occurrences is left out.  Ties in ``score`` go to the
    larger ``a``, then to the phrase that comes first by its bytes.

    Columns: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (the language's words) and
    ``score``.  Rows without a language form the language ``und``; null and empty texts
    have no words.  Repeated rows count each time.
    """
    counted, totals = frequent_phrases(docs, lang_col, text_col, longest, least)
    phrases = counted.where("words > 1").withColumn("list", F.split("phrase", " "))
    exact = "decimal(38,0)"

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", F.col("f").alias("a"), "k", _part(F.col("list"), 1, F.col("k")).alias("start"),
                       _part(F.col("list"), F.col("k") + 1, F.col("words") - F.col("k")).alias("end"))
    for part, n in (("start", "l"), ("end", "r")):
        cuts = cuts.join(counted.select("lang", F.col("phrase").alias(part), F.col("f").alias(n)), ["lang", part])
    cuts = cuts.withColumn("a_exact", F.col("a").cast(exact)).withColumn("sum", F.col("l").cast(exact) + F.col("r"))
    scored = cuts.withColumn("score", F.expr("(2000000 * a_exact) div sum")).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    spans = phrases.where("words > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    spans = spans.withColumn("from", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)))
    longer = spans.groupBy("lang", _part(F.col("list"), F.col("from"), F.col("length")).alias("phrase")).agg(F.max("f").alias("longer"))
    covered = F.coalesce(F.col("longer").cast(exact) * 100 >= F.col("a").cast(exact) * inside, F.lit(False))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(~covered)

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order))
    ranked = ranked if top is None else ranked.where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
