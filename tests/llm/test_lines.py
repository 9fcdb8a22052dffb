"""Reversible line dedup against counting by hand; all texts are made up for the tests."""

import numpy as np

from somnus.llm.lines import CuckooFilter, LineIndex
from somnus.session import run_folder

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
FOOTER = "  All Rights\tReserved \r"
TEXTS = [
    (1, f"first\n{FOOTER}\nlast"),
    (2, "ALL RIGHTS\tRESERVED"),
    (2, "ALL RIGHTS\tRESERVED"),
    (3, "all rights\treserved\nall rights\treserved\n\n"),
    (4, None),
    (5, ""),
    (None, f"no id\n{FOOTER}"),
    (6, "Ä line\nä line\n" * 3),
    (7, "Ä line\n" + "long " * 40_000),
]


def expected(counted, cleaned, min_documents):
    """Rows of ``cleaned`` without the lines found in ``min_documents`` texts of ``counted``."""
    key = lambda line: line.strip(SPACE).translate(LOWER)
    keys = [{key(line) for line in (text or "").split("\n")} for _, text in counted]
    rows = []
    for doc_id, text in cleaned:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or sum(key(line) in k for k in keys) < min_documents]
        rows.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept).encode()))
    return sorted(rows, key=repr)


def result(index, docs):
    rows = index.drop_lines(docs).collect()
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, bytes(r.kept)) for r in rows), key=repr)


def test_lines_return_when_documents_are_deleted(spark):
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    folder = f"{run_folder(spark, 'lines')}/index"
    index = LineIndex(spark, folder, min_documents=4)
    index.insert(frame(TEXTS[:3]))
    assert result(index, frame(TEXTS)) == expected(TEXTS[:3], TEXTS, 4)
    index.insert(frame(TEXTS[3:]))
    assert result(index, frame(TEXTS)) == expected(TEXTS, TEXTS, 4)
    index = LineIndex(spark, folder, min_documents=4)  # opened again
    index.delete(frame(TEXTS[1:3]))
    left = TEXTS[:1] + TEXTS[3:]
    assert result(index, frame(TEXTS)) == expected(left, TEXTS, 4)
    assert expected(left, TEXTS, 4) != expected(TEXTS, TEXTS, 4)


def test_counts_alone_give_the_same_lines(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    index = LineIndex(spark, f"{run_folder(spark, 'lines')}/index", min_documents=2, max_filter_bytes=-1)
    index.insert(docs)
    assert result(index, docs) == expected(TEXTS, TEXTS, 2)


def test_columns_named_like_results_and_empty_tables(spark):
    index = LineIndex(spark, f"{run_folder(spark, 'lines')}/index")
    docs = spark.createDataFrame([(1, "a\nb", "mine", 5)], "doc_id long, text string, Kept string, lines int")
    index.insert(docs.limit(0))
    assert index.drop_lines(docs.limit(0)).count() == 0
    cleaned = index.drop_lines(docs)
    assert cleaned.columns == ["doc_id", "text", "lines", "n_lines", "n_dropped", "kept"]
    assert tuple(cleaned.first()) == (1, "a\nb", 5, 2, 0, b"a\nb")


def test_filter_holds_what_was_added_and_not_removed():
    keys = np.random.default_rng(1).integers(-(2**62), 2**62, 3000)
    lines = CuckooFilter.sized_for(200)  # far too small, so it grows
    lines.add(keys)
    lines.remove(keys[:1000])
    held = CuckooFilter.from_bytes(lines.layers.tobytes(), lines.layers.shape[1]).contains(keys)
    assert held[1000:].all() and held[:1000].mean() < 0.05 and len(lines.layers) > 1
