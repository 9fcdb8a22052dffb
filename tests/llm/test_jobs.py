"""The corpus jobs over small made-up tables: every column against brute force or the public tokenizer libraries."""

import base64
import hashlib
import os
import random
import struct
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from somnus.llm import byte_bpe, jobs, near_vectors

SPACE = " \t\n\v\f\r"


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def ids_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def by_id(rows):
    return {r[0]: tuple(r)[1:] for r in rows.collect()}


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(8)
    words = "the green river Über maison d'été 漢字 can't 42 wind_mill stone, end. paper".split()
    text = lambda n: "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\n"]) for _ in range(n))
    rows = {i: text(draw.randint(1, 90)) for i in range(40)}
    passage = " ".join(f"w{i}" for i in range(40))
    rows |= {40: rows[3], 41: "own " + passage, 42: passage + " tail", 43: "Same Line\n" + text(6000)}
    rows |= {i: f" same line \nnumber {i}\r\n" for i in range(50, 62)}
    return rows | {70: None, 71: "", 72: " \n\t", 73: "½ 12", 74: "x" * 3000}


@pytest.fixture(scope="module")
def tables(spark, texts):
    folder = tempfile.mkdtemp(prefix="somnus-test-tables-")
    docs = [(i, t, "en" if i % 2 else "fr", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    pages = [(i, f"http://x/{i}", t) for i, t in texts.items()] + [(90, None, texts[43]), (91, None, texts[74])]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def test_packed_pieces_hold_the_librarys_tokens(spark, tables, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = {}
    for i, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start : start + 4096]
            expected[i, piece] = (start, len(part), zlib.crc32(ids_bytes(part)))
    got = jobs.packing_job(spark, tables).toPandas()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got.itertuples()} == expected
    assert len(got) == len(expected) > len(texts)
    for _, rows in got.sort_values("offset").groupby("sequence_id"):
        assert list(rows.offset) == [0, *rows.length.cumsum()[:-1]] and rows.length.sum() <= 4096


def test_byte_tokens_equal_the_library(spark, tables, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")) as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, file)}
    library = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = {i: library.encode_ordinary(t or "") for i, t in texts.items()}
    expected = {i: (len(x), sha256(ids_bytes(x)), sha256((texts[i] or "").encode())) for i, x in ids.items()}
    assert by_id(jobs.byte_bpe_job(spark, tables)) == expected


def test_repeated_passages_and_lines(spark, tables, texts):
    words = {i: (t or "").translate(dict.fromkeys(map(ord, SPACE), " ")).split(" ") for i, t in texts.items()}
    words = {i: [x for x in w if x] for i, w in words.items()}
    windows = {i: [tuple(w[k : k + 35]) for k in range(len(w) - 34)] for i, w in words.items()}
    count = Counter(x for own in windows.values() for x in own)
    expected = {}
    for i, w in words.items():
        gone = {k for at, x in enumerate(windows[i]) if count[x] > 1 for k in range(at, at + 35)}
        expected[i] = (len(w), len(gone), sha256(" ".join(x for k, x in enumerate(w) if k not in gone).encode()))
    assert by_id(jobs.substring_job(spark, tables)) == expected

    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))
    lines = {i: (t or "").split("\n") for i, t in texts.items()}
    holders = Counter(k for own in lines.values() for k in {key(x) for x in own})
    kept = {i: [x for x in own if not key(x) or holders[key(x)] < 10] for i, own in lines.items()}
    expected = {i: (len(own), len(own) - len(kept[i]), sha256("\n".join(kept[i]).encode())) for i, own in lines.items()}
    assert by_id(jobs.line_job(spark, tables)) == expected


def test_shards_and_archives_account_for_every_row(spark, tables, texts):
    got = jobs.sharding_job(spark, tables).toPandas()
    size = lambda t: len((t or "").encode())
    assert {r.doc_id: (r.size, r.text_crc32) for r in got.itertuples()} == {i: (size(t) + 16, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    assert all(sorted(rows.slot) == list(range(len(rows))) for _, rows in got.groupby("shard"))
    assert got.shard.between(0, 39).all() and set(got.law) == {"bytes"} and got.grown_shard.isna().all()

    pages = {i: (t or "").encode() for i, t in texts.items()} | {90: texts[43].encode(), 91: texts[74].encode()}
    last = {p: max(i for i, x in pages.items() if x == p) for p in pages.values() if len(p) >= 1000}
    stored = {i: last.get(p, i) for i, p in pages.items()}
    expected = {i: (len(p), hashlib.sha1(p).hexdigest(), *(("response", None) if stored[i] == i else ("revisit", stored[i]))) for i, p in pages.items()}
    assert by_id(jobs.warc_job(spark, tables)) == expected


def test_classifiers_name_their_held_out_fold(spark, tables, texts):
    fold = lambda i, n: zlib.crc32(str(i).encode()) % n
    scores = by_id(jobs.quality_job(spark, tables))
    assert {i: r[0] for i, r in scores.items()} == {i: fold(i, 5) == 0 for i in texts}
    assert all(0 <= score <= 1 and predicted == (score >= 0.3) for _, score, predicted in scores.values())
    languages = by_id(jobs.language_job(spark, tables))
    assert {i: r[0] for i, r in languages.items()} == {i: fold(i, 4) == 2 for i in texts}
    assert {i for i, r in languages.items() if r[1] == "und"} == {70, 71, 72, 73}
    assert all(0 <= r[2] <= 1 and r[1] in ("en", "fr", "und") for r in languages.values())


def test_audit_asks_for_missing_links(spark):
    draw = np.random.default_rng(6)
    x = np.repeat(draw.normal(size=(60, 16)), 5, axis=0) + 0.03 * draw.normal(size=(300, 16))
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    vectors = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "id long, vector array<double>, label int")
    groups = near_vectors.audited_groups(vectors, leaf=8, missed=0.9, audited=300)
    assert {r.id: r.n_links for r in groups.collect()} == dict(enumerate(links.tolist()))
