"""Corpus operators against brute force, round trips and held-out accuracy, on small
made-up tables that hold nulls, repeated rows, ties and empty and long texts."""

from __future__ import annotations

import hashlib
import os
import random
import time
import unicodedata
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortlens.llm import (chat_format, components, embedding_dedup, exact_dedup, html_text, mixing, packing, quality, simhash,
                            surrogates, toxicity)

DOC = "doc_id long, text string, source string, count long, slot string"
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


def documents(seed: int = 0, n: int = 150):
    """Invented texts with copies, near copies, nulls, an empty and a long text, and columns
    whose names an operator might use itself."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ba", "ne", "ti", "Or", "üs"]) for _ in range(rng.randint(1, 4)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 120))) for _ in range(n)]
    texts += [t.replace(" ", "\n") for t in texts[:20]] + [t + " end" for t in texts[20:50]] + [texts[0]] * 60
    texts += [None, None, "", " \t", "x", "long " * 40_000]
    rows = [(i, t, rng.choice(["a", "a", "b", None]), i, "s") for i, t in enumerate(texts)]
    return rows + [(None, "no id", "a", 1, "s"), rows[3], rows[3]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), DOC).repartition(5).cache()


def test_components_of_chains_stars_and_self_links(spark):
    links = [(i, i + 1) for i in range(20, 60)] + [(5, i) for i in range(100, 140)] + [(7, 7), (None, 3), (9, 8), (8, 9)]
    got = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {**{i: 20 for i in range(21, 61)}, **{i: 5 for i in range(100, 140)}, 9: 8}
    assert components.connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_exact_duplicates_equal_brute_force(docs):
    groups = defaultdict(list)
    for r in docs.collect():
        groups["".join((r.text or "").translate({c: None for c in (9, 10, 11, 12, 13, 32)}))].append(r)
    want = {}
    for body, rows in groups.items():
        best = min(rows, key=lambda r: (-len(r.text or ""), r.doc_id is None, r.doc_id or 0))
        want.update({r.doc_id: (best.doc_id, len(rows), hashlib.sha256(body.encode()).hexdigest()) for r in rows})
    got = exact_dedup.exact_duplicates(docs).collect()
    assert len(got) == docs.count() and {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in got} == want
    assert sum(r.kept for r in got) == len(groups)


def test_only_texts_that_may_have_a_copy_are_moved(spark):
    once, twice = spark.range(500), spark.range(500, 520)
    hashes = [r[0] for r in once.union(twice).select(F.xxhash64("id")).collect()]
    marks = exact_dedup._repeated(once.union(twice).union(twice).select(F.xxhash64("id").alias("hash")))
    found = exact_dedup._marked(marks, np.array(hashes))
    assert found[500:].all() and not found[:500].any()


def test_a_hash_collision_does_not_merge_texts():
    import pyarrow as pa

    columns = {"hash": [1, 1, 1], "body": [b"x", b"y", b"x"], "sha256": ["x", "y", "x"], "n": [1, 1, 2], "length": [1, 1, 1],
               "best_id": [5, 6, None], "best_uid": [0, 1, 2], "entry": [10, 11, 12]}
    out = [r for b in exact_dedup._compare_chains(iter([pa.RecordBatch.from_pydict(columns)])) for r in b.to_pylist()]
    assert {r["entry"]: (r["keep_id"], r["group_size"]) for r in out} == {10: (5, 3), 12: (5, 3), 11: (6, 1)}


def test_the_directory_doubles_and_joins_small_buckets(spark):
    directory, bits = exact_dedup._directory(spark.range(3000).select(F.xxhash64("id").alias("hash")), 100)
    buckets = [r.bucket for r in directory.orderBy("slot").collect()]
    assert len(buckets) == 1 << bits and 30 <= len(set(buckets)) <= len(buckets) and buckets == sorted(buckets)


def test_simhash_components_equal_brute_force(docs):
    rows = [r for r in docs.collect() if r.doc_id is not None]
    prints = np.array([simhash.fingerprint(r.text) for r in rows], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    component = np.array([r.doc_id for r in rows])
    while True:
        new = np.where(near, component[None, :], 1 << 60).min(1)
        if (new == component).all():
            break
        component = new
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_components(docs, shard_rows=16).collect()}
    assert {k: v for k, v in got.items() if k is not None} == {
        r.doc_id: (f"{int(p):016x}", int(c)) for r, p, c in zip(rows, prints, component)}


def test_vantage_point_search_finds_every_close_pair():
    rng = np.random.default_rng(1)
    far = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    x = np.unique(np.concatenate([far, far[:900] ^ (np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64)), np.arange(1500, dtype=np.uint64)]))
    a, b = simhash.close_pairs(x, 2)
    want = {(int(i), int(j)) for i, j in zip(*np.nonzero(np.bitwise_count(x[:, None] ^ x[None, :]) <= 2)) if i < j}
    assert {(min(i, j), max(i, j)) for i, j in zip(a.tolist(), b.tolist())} == want
    at, shard = simhash.Tree.fit(x[::5], 4, 2).shards(x)
    together = defaultdict(set)
    for i, s in zip(at.tolist(), shard.tolist()):
        together[i].add(s)
    assert all(together[i] & together[j] for i, j in want)


def test_a_crowded_region_is_split_or_marked():
    rng = np.random.default_rng(3)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (20_000, 6)).astype(np.uint64), axis=1)
    x = np.unique(np.r_[rng.integers(0, 1 << 63, 10_000).astype(np.uint64), np.uint64(12345) ^ flips])  # two thirds near one point
    tree = simhash.Tree.fit(np.sort(rng.choice(x, 1000, replace=False)), 64, 2)
    at, shard = tree.shards(x)
    rows = np.bincount(shard, minlength=tree.shares.size)
    assert set(at) == set(range(x.size)) and np.count_nonzero(rows) > 8
    # What distance cannot split is marked, and then dealt as pairs of groups.
    assert rows[tree.shares == 0].max() < x.size / 8


def test_embedding_components_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 8))
    vectors = [(base[i % 60] + rng.normal(scale=0.12, size=8)).tolist() for i in range(700)] + [base[0].tolist()] * 300
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0], [2.0, 4.0]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>")
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    component = np.arange(len(x))
    while True:
        new = np.where(near, component[None, :], len(x)).min(1)
        if (new == component).all():
            break
        component = new
    want = {i: (int(near[i].sum()) - 1, int(component[i])) for i in range(len(x))}
    want |= {len(x) + i: (0, len(x) + i) for i in range(5)} | {len(x) + 5: (1, len(x) + 5), len(x) + 6: (1, len(x) + 5)}
    got = embedding_dedup.embedding_components(table, block_rows=128).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want and all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_a_crowded_cell_counts_every_link_once_whatever_the_ids(spark):
    rng = np.random.default_rng(5)
    vectors = (np.ones(8) + rng.normal(scale=0.01, size=(400, 8))).tolist()  # all of them link
    ids = [None, *(420 * i + 1 for i in range(1, 399)), 421]  # one remainder for any number of parts; one id twice
    table = spark.createDataFrame(list(zip(ids, vectors)), "vec_id long, embedding array<double>")
    got = embedding_dedup.embedding_components(table, block_rows=64).collect()
    assert len(got) == 400 and {(r.n_links, r.component_id) for r in got} == {(399, 421)}
    alone = spark.createDataFrame([(None, [1.0, 0.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert {tuple(r) for r in embedding_dedup.embedding_components(alone).collect()} == {(None, 0, None, True), (3, 0, 3, True)}


def test_blocks_within_reach_are_found_from_both_sides():
    rng = np.random.default_rng(0)
    cells = sorted({tuple(c) for c in rng.integers(-2, 3, (200, 4)).tolist()})
    blocks = embedding_dedup.Blocks([(c, int(rng.integers(1, 40))) for c in cells[:-1]] + [(cells[-1], 95)], 30, 0.45)
    near = {b: set(blocks.near(b).tolist()) for b in range(blocks.count)}
    assert all(b in near[b] and all(b in near[o] for o in near[b]) for b in near)
    for a in cells:
        for b in cells:
            if np.sqrt((np.maximum(0, np.abs(np.subtract(a, b)) - 1) ** 2).sum()) <= 1:
                assert {blocks.block(b, s) for s in range(4)} <= near[blocks.block(a, 1)]


def test_zeros_of_either_sign_are_equal(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, -0.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert {tuple(r) for r in embedding_dedup.embedding_components(vectors).collect()} == {(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)}


def test_toxicity_and_quality_rank_held_out_texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["ba", "ne", "ti", "or"]) for _ in range(3))
    plain = [" ".join(word() for _ in range(60)) for _ in range(900)]
    toxic = np.array([i % 4 == 0 for i in range(900)])
    rude = [t + " you awful fool " + word() if y else t for t, y in zip(plain, toxic)]
    rows = [np.unique(toxicity.features(t, 16)) for t in rude]
    w, bias = toxicity.fit(rows[:600], toxic[:600], toxicity.Ftrl(bits=16))
    assert (((np.array([w[r].sum() for r in rows[600:]]) + bias) > 0) == toxic[600:]).mean() > 0.95 and (w != 0).sum() < 2000
    good = np.array([rng.random() < 0.75 for _ in plain])
    junk = [t if ok else t.upper().replace(" ", "!! ") for t, ok in zip(plain, good)]
    x = np.stack([quality.features(t, 8) for t in junk])
    w, prior = quality.fit(x[:600][good[:600]][:200], x[:600], quality.PuOptions(bits=8))
    assert abs(prior - 0.75) < 0.12 and ((x[600:] @ w > 0) == good[600:]).mean() > 0.95


def test_training_without_labels_scores_every_text(spark, docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    scores = docs.select(toxicity.scorer(toxicity.train(docs, none, "toxic", F.lit(True)))("text").alias("s")).distinct().collect()
    assert [r.s for r in scores] == [0.5]


@pytest.mark.skipif(not os.path.exists(RANKS), reason="needs the vocabulary files")
def test_packing_keeps_every_token_without_gaps(docs):
    tokenizer = packing.encoding(RANKS)
    packed = packing.pack(packing.token_pieces(docs, RANKS, keep_ids=True, capacity=128), capacity=128).cache()
    rows = packed.collect()
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length, r.ids))
    for parts in places.values():
        parts.sort(key=lambda p: p[0])
        assert [p[0] for p in parts] == np.cumsum([0] + [p[1] for p in parts])[:-1].tolist() and sum(p[1] for p in parts) <= 128
    assert len(places) <= 1.05 * sum(r.length for r in rows) / 128 + 1
    texts = {r.doc_id: r.text or "" for r in docs.collect() if r.doc_id not in (None, 3)}
    for key, text in texts.items():
        ids = b"".join(r.ids for r in sorted((r for r in rows if r.doc_id == key), key=lambda r: r.piece))
        assert np.frombuffer(ids, "<u4").tolist() == packing.encode(tokenizer, text) + [2]
    made = {r.sequence_id: bytes(r.ids) for r in packing.sequences(packed).collect()}
    assert made == {k: b"".join(p[2] for p in v) for k, v in places.items()}


@pytest.mark.parametrize("counts, most", [
    (np.r_[0, np.full(1024, 100_000)], 1.001),  # lengths spread evenly
    (np.r_[0, np.full(1024, 3)], 1.01),
    (np.bincount([520, 260, 244] * 5000, minlength=1025), 1.0),  # one mix fills a sequence exactly
    (np.bincount([700] * 50, minlength=1025), 1024 / 700 + 0.01),  # nothing fits beside a piece
    (np.zeros(1025, np.int64), 1.0),
])
def test_the_packing_plan_holds_every_piece_in_few_sequences(counts, most):
    plan = packing.plan_sequences(counts, 1024)
    assert plan.sequences <= most * -(-(counts @ np.arange(1025)) // 1024)
    following = np.r_[plan.length[1:] == plan.length[:-1], False]
    assert (np.diff(plan.first)[following[:-1]] > 0).all()
    if counts.sum() < 20_000:
        length = np.repeat(np.arange(1025), counts)
        number = np.concatenate([np.arange(n) for n in counts])
        sequence, offset = plan.place(length, number)
        order = np.lexsort((offset, sequence))
        sequence, offset, end = sequence[order], offset[order], (offset + length)[order]
        new = np.r_[True, np.diff(sequence) > 0][: len(order)]
        assert (offset[new] == 0).all() and (end <= 1024).all() and (offset[1:] == end[:-1])[~new[1:]].all()


@pytest.mark.skipif(not os.path.exists(RANKS), reason="needs the vocabulary files")
def test_token_ids_equal_those_of_the_tokenizer_file():
    from tokenizers import Tokenizer

    slow = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    texts = [r[1] or "" for r in documents(5, 60)] + ["a  b\n\n c\t", "<|endoftext|> it's １２½", "a" + " " * 30_000 + "b", "\n" * 12_000, "é नमस्ते 你好"]
    for text in texts:
        assert packing.encode(packing.encoding(RANKS), text) == slow.encode(text, add_special_tokens=False).ids


def test_mixing_reaches_target_weights(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 8, "big").when(F.col("id") % 10 == 8, None).otherwise("small")
                                      .alias("source"), F.concat(F.lit("text "), F.col("id") % 1000 + 1000).alias("text"), F.lit(1).alias("rate"),
                                      F.lit(2).alias("key"), F.lit(3).alias("Copy"))
    mixed = mixing.mix_sources(rows, weights={"big": 1.0, "small": 3.0}, copy_col="copy").cache()
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"big", "small"} and abs(counts["big"] - 5000) < 300 and abs(counts["small"] - 15_000) < 600
    copies = [r["count"] for r in mixed.where("source = 'small'").groupBy("doc_id").count().collect()]
    assert abs(np.var(copies + [0] * (2000 - len(copies))) / 7.5 - 1) < 0.15  # as wide as a Poisson distribution
    again = mixing.mix_sources(rows, weights={"big": 1.0, "small": 3.0}, copy_col="copy")
    assert mixed.columns == ["doc_id", "source", "text", "rate", "key", "copy"] and mixed.exceptAll(again).count() == 0
    assert mixing.mix_sources(rows.limit(0)).count() == 0


def test_chats_read_back_as_written(spark):
    # Invented turns that imitate template marks.
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\nhi", "<^|a", "<", "", None, "[^/INST]", "é\n\n", "<|im_next|>"]
    rng = random.Random(4)
    turns = [(c, i if i % 7 else None, rng.choice(["user", "assistant", "assistant", None, "two\nlines", "<|im_line|>"]), rng.choice(texts)) for c in (1, 2, None) for i in range(60)]
    table = spark.createDataFrame(turns + turns[:5], "conv_id long, turn long, role string, text string").repartition(4)
    chats = chat_format.format_chats(table)
    key = lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")
    read = chats.select("conv_id", "formatted", "segments", chat_format.read_turns(F.col("formatted")).alias("read")).collect()
    # Rows without a conversation stand alone.
    alone = [(t.role, t.text) for r in read if r.conv_id is None for t in r.read]
    assert sorted(alone) == sorted((t[2] or "", t[3] or "") for t in turns if t[0] is None) and len(read) == 2 + len(alone)
    for r in (r for r in read if r.conv_id is not None):
        own = sorted((t for t in turns + turns[:5] if t[0] == r.conv_id), key=key)
        assert [(t.role, t.text) for t in r.read] == [(t[2] or "", t[3] or "") for t in own]
        assert "".join(s.text for s in r.segments) == r.formatted and sum(s.loss for s in r.segments) == sum(t[2] == "assistant" for t in own)


def test_main_text_leaves_out_what_surrounds_it():
    trees = html_text.train(["Some words, in a sentence. And one more.", "Short text", "A longer text, with commas, and more than one sentence. " * 4])
    page = ('<html><head><title>T</title></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav><article><h1>Head &amp; line</h1><p>One<br>two '
            '<b>three</b>.<p>Four,\n five.</p><script>no()</script></article><div class="comments"><p>Nice!</p></div><footer>&copy; us</footer></body></html>')
    assert html_text.main_texts([page, "", None, page.replace("article", "aside")], trees) == ["Head & line\nOne two three.\nFour, five.", "", "", ""]
    assert html_text.decode([-1, 0, 1, 1, 0], np.array([0, 1.0, 3.0, -2.0, -4.0])).tolist() == [True, True, True, False, False]
    assert html_text.decode([-1, 0, 1, 1], np.array([0, -0.5, 3.0, 3.0])).tolist() == [True, False, False, False]  # nothing kept inside a dropped one


def test_pages_without_head_end_or_block_elements_keep_their_text():
    trees = html_text.train(["Some words, in a sentence. And one more.", "Short text", "A longer text, with commas, and more than one sentence. " * 4])
    article = "<article><p>One, two and three.</p></article>"
    pages = [f"<html><head><title>T</title><body>{article}</body></html>", f"<head><meta charset='utf-8'><title>T</title>{article}",
             "Hello <b>world</b>", "A plain page, with a sentence or two. And nothing else."]
    assert html_text.main_texts(pages, trees) == ["One, two and three."] * 2 + ["Hello world", pages[3]]


def test_training_draws_pages_with_text_and_copies_one_by_one(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(html_text, "train", seen.extend)
    html = F.when(F.col("id") % 3 == 0, None).when(F.col("id") % 3 == 1, "<p>copy</p>").otherwise(F.concat(F.lit("<p>page "), "id", F.lit("</p>")))
    pages = spark.range(9000).select(F.col("id").alias("page_id"), html.alias("html"))
    html_text.extract_main_text(pages, id_col="page_id")
    assert 120 < len(seen) < 300 and 0.3 < seen.count("copy") / len(seen) < 0.7


def test_surrogates_keep_kind_format_and_identity(spark):
    # Invented personal data.
    texts = ["Mail Ann.Lee@mail.example.com or ann.lee@mail.example.com, card 4111 1111 1111 1111.", "Host 10.0.0.7, call +1 (212) 555-0100. Card 4111111111111111",
             'token = "0a1b2c3d4e5f60718293"', "Maria Lopez met Peter Brown.", None, "", "Version 2.0 of 1999"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    done = surrogates.replace_personal_data(table, "k").cache()
    got = {r.doc_id: r for r in done.collect()}
    assert [len(got[i].entities) for i in range(7)] == [3, 3, 1, 2, 0, 0, 0] and got[6].text == texts[6] and got[4].text is None
    assert all(r.text[e.start: e.start + e.length] == e.surrogate for r in got.values() for e in r.entities)
    a, b, card = got[0].entities
    assert a.entity == b.entity and a.surrogate.lower() == b.surrogate and a.surrogate != "Ann.Lee@mail.example.com"
    other = got[1].entities[2]
    assert other.entity == card.entity and card.surrogate.replace(" ", "") == other.surrogate and surrogates._luhn(other.surrogate)
    assert got[3].entities[0].surrogate.split()[0].lower() in surrogates.FEMALE and got[3].entities[1].surrogate.split()[0].lower() in surrogates.MALE
    key = b"k" * 32
    assert len({surrogates.surrogate("phone", f"{i:04d}", key) for i in range(10_000)}) == 10_000
    assert surrogates.surrogate_collisions(done).count() == 0


def test_names_and_phones_are_found_without_a_title_or_country_code():
    # Invented people and numbers.
    found = lambda text: [text[a:b] for a, b, *_ in surrogates.find(text)]
    assert found("Robert Miller met Olga Petrova's son and Anna Maria de la Cruz.") == ["Robert Miller", "Olga Petrova", "Anna Maria de la Cruz"]
    assert found("Regards,\nXanthe Brown") == ["Xanthe Brown"]
    assert found("06 12 34 56 78, 030 12345678, (02) 9374 4000 or tel. 612 345 678") == ["6 12 34 56 78", "30 12345678", "(02) 9374 4000", "612 345 678"]
    assert found("On 01.02.2003 10:30 it cost 1 000 000 000, see 12 (2019) 123-145 and 0.123456789") == []


@pytest.mark.parametrize("text", ["Mr 王伟 came", "Dear אבי כהן,", "Mrs فاطمة الزهراء left", "Herr Łukasz Żółć kam", "Frau 山田花子", "Prof. 김철수 spoke"])
def test_names_of_any_script_are_replaced_in_their_script(text):
    # Invented people.
    (a, b, kind, _), = surrogates.find(text)
    new = surrogates.surrogate(kind, text[a:b], b"k" * 32)
    script = lambda word: {unicodedata.name(c).split()[0] for c in word if c.isalpha()}
    assert script(new) == script(text[a:b]) and all(x != y for x, y in zip(new.split(), text[a:b].split()))


def test_a_person_has_one_surrogate_with_or_without_a_title_and_no_two_share_one():
    key = b"k" * 32
    made = set()
    for text in ("Mrs Xanthe Brown", "Dear Xanthe Brown", "Regards, Xanthe Brown"):
        (a, b, kind, _), = surrogates.find(text)
        made.add(surrogates.surrogate(kind, text[a:b], key))
    assert len(made) == 1
    for names in (surrogates.FEMALE, surrogates.MALE, surrogates.EITHER):
        new = [surrogates.surrogate("name", n.title(), key).lower() for n in names]
        assert sorted(new) == sorted(names) and all(x != y for x, y in zip(new, names))
    # All names of the format of Eva: listed ones stay listed, and none meets another.
    words = [x + c + y for x in "aeiou" for c in "bcdfghjklmnpqrstvwxyz" for y in "aeiou"]
    made = {w: surrogates.surrogate("name", f"{w.title()} Brown", key).split()[0].lower() for w in words}
    assert len(set(made.values())) == len(words) and all((made[w] in surrogates._LISTED) == (w in surrogates._LISTED) for w in words)


def test_empty_tables_and_the_pipeline(spark, docs, tmp_path):
    empty = docs.limit(0)
    assert exact_dedup.exact_duplicates(empty).count() == simhash.simhash_components(empty).count() == 0
    assert embedding_dedup.embedding_components(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert chat_format.format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
    assert html_text.extract_main_text(spark.createDataFrame([], "html string")).count() == 0
    if os.path.exists(RANKS):
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame([(i, i % 2) for i in range(0, 90)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        assert packing.pack(packing.token_pieces(empty, RANKS)).count() == 0
        assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
    assert set(exact_dedup.drop_exact_duplicates(docs).columns) == set(docs.columns) == set(simhash.drop_near_duplicates(docs).columns)


@pytest.mark.parametrize("html, blocks", [
    ("<p>One <svg/> two, three.</p>", ["One two, three."]),
    ("<p>One <svg><path d='x'/><text>no</text></svg> two</p>", ["One two"]),
    ("<p>a <script>x()</script>b <noscript>n</noscript>c <button>d</button>e</p>", ["a b c e"]),
    ("<p>a <input> <picture><source><img></picture> b<p>c", ["a b", "c"]),
    ("<p>a <math><mi>x</mi><mo>=</mo><mn>1</mn></math> <my-tag>b</my-tag></p>", ["a x=1 b"]),
    ("<p>a<div>b<table><tr><td>c<td>d</table>e</div>f", ["a", "b", "c", "d", "e", "f"]),
])
def test_only_block_elements_end_a_block(html, blocks):
    assert [text for _, text, _ in html_text.Page(html).blocks] == blocks


@pytest.mark.parametrize("tag", ["div", "span", "li", "button"])
def test_parsing_time_grows_with_the_page_only(tag):
    start = time.process_time()
    assert "".join(text for _, text, _ in html_text.Page(f"<{tag}>x" * 100_000).blocks).count("x") in (0, 100_000)
    assert time.process_time() - start < 30
