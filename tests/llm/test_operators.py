"""Corpus operators against brute force and round trips, on small made-up rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from somnus.llm import byte_bpe, jaccard, language, near_vectors, neighbours, packing, quality, shards, substrings, warc
from somnus.llm.components import connected_components

DOCS = "doc_id long, text string, shard int"


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    """Invented texts with copies, near copies, a shared passage, and odd rows."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("aeioustrn") for _ in range(draw.randint(1, 7)))
    base = [[word() for _ in range(draw.randint(3, 160))] for _ in range(40)]
    shared = [word() for _ in range(45)]
    rows = [" ".join(w) for w in base] + [" ".join(base[3]), " ".join(base[4][:-1] + ["zz"]), "The " * 90]
    rows += [" ".join(base[i][:9] + shared + base[i][9:]) for i in (5, 6)]
    return [*rows, None, "", " \n", "é, ß!", "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_packing_keeps_every_token_in_gapless_sequences(docs, empty, texts):
    got = packing.pack_documents(docs, _file("word_bpe_49k.json"), capacity=64).toPandas()
    assert set(got.doc_id) == set(range(len(texts)))
    for _, pieces in got.sort_values("offset").groupby("sequence_id"):
        assert list(pieces.offset) == [0, *pieces.length.cumsum()[:-1]] and pieces.length.sum() <= 64
    assert got.sequence_id.nunique() <= 1.05 * got.length.sum() / 64 + 1
    assert packing.pack_documents(empty, _file("word_bpe_49k.json")).count() == 0


def test_dominant_pairs_fill_sequences():
    plan = packing.PackingPlan({7: 5, 3: 4, 10: 2, 2: 1}, 10)
    assert plan.sequences == 7


def test_repeated_windows_are_removed(docs, empty, texts):
    words = [(t or "").split() for t in texts]
    windows = [[tuple(w[i : i + 35]) for i in range(len(w) - 34)] for w in words]
    every = [x for w in windows for x in w]
    got = {r.doc_id: r for r in substrings.remove_repeats(docs).collect()}
    for i, (w, own) in enumerate(zip(words, windows, strict=True)):
        gone = {k for at, x in enumerate(own) if every.count(x) > 1 for k in range(at, at + 35)}
        assert (got[i].n_words, got[i].n_removed, got[i].shard) == (len(w), len(gone), 7)
        assert got[i].kept.decode() == " ".join(x for k, x in enumerate(w) if k not in gone)
    assert substrings.remove_repeats(empty).count() == 0


def test_jaccard_groups_equal_brute_force(docs, empty, texts):
    sets = [{tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set() for w in ((t or "").lower().split() for t in texts)]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 90 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.jaccard_groups(docs, 3, 90).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert jaccard.jaccard_groups(empty).count() == 0


def test_byte_bpe_round_trip_appends_and_edits(docs, empty, texts):
    ranks = _file("byte_bpe_multi_50k.tiktoken")
    got = {r.doc_id: bytes(r.decoded).decode() for r in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()}
    assert got == {i: t or "" for i, t in enumerate(texts)}
    assert byte_bpe.encode(empty, ranks).count() == 0
    vocabulary = byte_bpe.Codec(open(ranks).read()).vocabulary
    table = byte_bpe.PrefixTable(vocabulary, b" wonder")
    table.append(b"fully")
    table.edit(2, 5, b"a")
    assert table.last == byte_bpe.PrefixTable(vocabulary, b" waerfully").last


def test_byte_bpe_decoding_does_not_encode_again(docs):
    ranks = _file("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    assert decoded.columns == ["doc_id", "ids", "decoded"]
    assert decoded._jdf.queryExecution().optimizedPlan().toString().count("encode_texts(") == 1


def test_byte_bpe_encodes_many_pieces_together_like_single_ones():
    vocabulary = byte_bpe.Codec(open(_file("byte_bpe_multi_50k.tiktoken")).read()).vocabulary
    pieces = [b" wonderfully", b"", b"a", b" " + b"straightforward" * 9, "äöü日本".encode(), b"!!!", b" wonderfully"]
    ids, counts = byte_bpe.PieceTables(vocabulary).ids(pieces)
    single = [byte_bpe.PrefixTable(vocabulary, piece).ids() for piece in pieces]
    assert (ids.tolist(), counts.tolist()) == (sum(single, []), list(map(len, single)))


def test_shards_are_even_and_slots_gapless(docs, empty, texts):
    got = shards.histogram_shards(docs.drop("shard"), 4).toPandas()
    assert sorted(got.doc_id) == list(range(len(texts)))
    for _, rows in got.groupby("shard"):
        assert sorted(rows.slot) == list(range(len(rows)))
    assert got.groupby("shard")["size"].sum().max() <= got["size"].sum() / 4 + got["size"].max()
    assert shards.histogram_shards(empty.drop("shard"), 4).count() == 0


def test_archives_give_back_segmented_and_repeated_payloads(spark, scratch):
    payloads = ["a" * 3000, "é" * 900, "a" * 3000, None, "short", "short", "WARC/1.1\r\n\r\n" * 200]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://x/{i}", p) for i, p in enumerate(payloads)], "id long, url string, payload string")
    warc.write_archives(pages, f"{scratch}/warc", segment_bytes=700)
    got = {r.record_id: r for r in warc.read_archives(spark, f"{scratch}/warc").collect()}
    for i, payload in enumerate(payloads):
        record = got[f"<urn:page:{i}>"]
        assert (record.type, record.refers_to) == (("revisit", "<urn:page:2>") if i == 0 else ("response", None))
        assert i == 0 or bytes(record.payload).decode() == (payload or "")


def test_neighbours_and_groups_equal_brute_force(spark):
    x = np.random.default_rng(1).normal(size=(300, 16))
    x[50:60] = x[50] + 0.01 * x[50:60]
    rows = [(i, v.tolist(), i % 1) for i, v in enumerate(x)] + [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, x[50].tolist(), None)]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>, label int")
    usable = neighbours.usable_vectors(vectors.withColumn("part", F.lit(0)))
    assert usable.count() == 301
    found = neighbours.nearest_vectors(usable.where("id < 20"), usable, nearest=5).toPandas()
    all_x = np.vstack([x, x[50]])
    for i, hits in found.groupby("id"):
        near = all_x @ x[i]
        near[i] = -np.inf
        assert np.allclose(hits.sort_values("rank").score, np.sort(near)[::-1][:5])
    groups = {r.id: (r.n_links, r.component_id) for r in near_vectors.near_groups(vectors).collect()}
    assert groups == {i: (9, 50) if 50 <= i < 60 else (0, i) for i in range(304)}


def test_links_between_tight_groups_count(spark, monkeypatch):
    draw = np.random.default_rng(2)
    a, b, c = np.linalg.qr(draw.normal(size=(16, 3)))[0].T
    turned = lambda cosine: cosine * a + np.sqrt(1 - cosine**2) * b
    x = np.vstack([np.tile(a, (30, 1)), np.tile(turned(0.985), (30, 1)), np.tile(c, (30, 1))]) + 1e-4 * draw.normal(size=(90, 16))
    x = np.vstack([x, x[:1], x[:1], draw.normal(size=(40, 16))])
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    expected = {i: (links[i], 0 if i < 60 or i in (90, 91) else 60 if i < 90 else i) for i in range(len(x))}
    vectors = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "id long, vector array<double>, label int")
    assert {r.id: (r.n_links, r.component_id) for r in near_vectors.near_groups(vectors).collect()} == expected
    audit = near_vectors.audit_links(vectors, near_vectors.near_groups(vectors), vectors.where("id % 9 = 0")).collect()
    assert {r.id: (r.n_links, r.n_true) for r in audit} == {i: (links[i], links[i]) for i in range(0, len(x), 9)}
    monkeypatch.setattr(near_vectors, "BLOCK", 12)
    assert {r.id: (r.n_links, r.component_id) for r in near_vectors.near_groups(vectors, leaf=8, missed=1e-6).collect()} == expected


def test_neighbours_join_a_group_larger_than_a_leaf(spark):
    draw = np.random.default_rng(3)
    x = np.sign(draw.normal(size=16)) + 1e-3 * draw.normal(size=(300, 16))
    vectors = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "id long, vector array<double>, part int")
    graph = neighbours.neighbour_graph(vectors, keep=5, trees=3, leaf=20)
    links = graph.select(F.col("id").alias("a"), F.explode("found.id").alias("b"))
    assert {(r.component, r["count"]) for r in connected_components(links).groupBy("component").count().collect()} == {(0, 300)}


def test_repeated_rows_leave_one_document(spark):
    clean, other = (" ".join(f"{name}{i}" for i in range(60)) for name in ("clean", "other"))
    rows = [(1, clean, 7), (1, clean, 7), (2, other, 7), (None, None, 7), (None, None, 7)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("n_chars", F.length("text").cast("long"))
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    left = corpus_pipeline.remove_passages(spark, kept, "")
    assert kept.where("doc_id is null").count() == 2
    assert sorted((r.doc_id, r.text) for r in left.where("doc_id is not null").collect()) == [(1, clean), (2, other)]


def test_classifiers_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    labels = spark.read.parquet(str(data_dir / "sf0.01" / "labels.parquet"))
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string")
    model = language.fit(docs.where("doc_id % 4 > 0"), _file("piece_bpe_32k.model"))
    right = language.identify(docs.where("doc_id % 4 = 0"), model).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
    assert {r.lang_pred for r in language.identify(odd, model).collect()} == {"und"}
    model = quality.fit(docs.join(labels, "doc_id").where("doc_id % 5 > 0"))
    scored = quality.score(docs.join(labels, "doc_id").where("doc_id % 5 = 0"), model)
    assert scored.agg(F.avg(((F.col("score") >= 0.3).cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.9
    assert quality.score(odd, model).where("score between 0 and 1").count() == 3


def test_word_probability_sums_all_segmentations():
    pieces = {"▁": 0.1, "▁a": 0.2, "a": 0.3, "ab": 0.15, "b": 0.25, "▁abab": 0.05}
    model = language.PieceModel(["x"], list(pieces), np.array(list(pieces.values()))[:, None])

    def total(rest):  # a character that is no piece has the smallest probability
        return sum((pieces.get(rest[:n]) or (0.05 if n == 1 else 0)) * total(rest[n:]) for n in range(1, len(rest) + 1)) if rest else 1

    words = ["a", "abab", "bcab", "c", "ababab"]
    assert np.allclose(np.exp(model.words(words))[:, 0], [total("▁" + word) for word in words])
    assert model.words([]).shape == (0, 1)
