"""Passage removal where one line stands in very many surroundings; the texts are made up for the test."""

import random
from collections import Counter

import pytest

from somnus.llm import substrings


@pytest.mark.parametrize("stretches", [5, 2000])
def test_common_line_in_many_surroundings(spark, monkeypatch, stretches):
    monkeypatch.setattr(substrings, "SHARD_STRETCHES", stretches)
    draw = random.Random(8)
    words = lambda n: [f"w{draw.randint(0, 9999)}" for _ in range(n)]
    line, before, after = words(20), words(12), words(15)
    texts = [words(draw.randint(0, 40)) + line + words(draw.randint(0, 40)) for _ in range(60)]
    texts += [words(9) + before + line + after + words(9) for _ in range(3)] + [before + line + after, line + line + line]
    windows = [[tuple(t[i : i + 35]) for i in range(len(t) - 34)] for t in texts]
    times = Counter(w for own in windows for w in own)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(None, " ".join(texts[0]))], "doc_id long, text string")
    times.update(windows[0])  # the row without id is a place of its passages too
    got = {r.doc_id: bytes(r.kept).decode().split() for r in substrings.remove_repeats(docs).collect()}
    for i, (text, own) in enumerate(zip(texts, windows, strict=True)):
        gone = {k for at, w in enumerate(own) if times[w] > 1 for k in range(at, at + 35)}
        assert got[i] == [w for k, w in enumerate(text) if k not in gone], i
    assert got[None] == texts[0]
