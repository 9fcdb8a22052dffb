"""The whole pipeline on a small corpus made up for the test, with odd rows and clashing columns."""

import random

import corpus_pipeline
from somnus.llm import language


def corpus():
    draw = random.Random(4)
    words = "the quick river house green over window paper mountain singing small bright letter garden under walked".split()
    text = lambda n: " ".join(f"{draw.choice(words)}{draw.choice(['', 's', 'er', 'ing'])}" for _ in range(n)) + "."
    rows = [(i, text(draw.randint(40, 160))) for i in range(60)]
    junk = lambda: " ".join(draw.choice(["$$$", "77%", "BUY", "X9", "!!!", "0"]) for _ in range(draw.randint(40, 160)))
    rows += [(i, junk()) for i in range(300, 320)]
    passage = text(60)
    rows += [(100, rows[0][1]), (100, rows[0][1]), (101, text(80) + " " + passage), (102, text(90) + " " + passage)]
    return rows + [(200, None), (201, ""), (202, "½ ² 12 %"), (None, text(50))], passage


def test_pipeline_keeps_columns_and_clean_documents(spark, scratch):
    rows, passage = corpus()
    table = [(i, t, "en", "web", len(t or ""), 7.5, f"mine {i}") for i, t in rows]
    docs = spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long, score double, kept string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(60)] + [(i, 0, 0) for i in range(300, 320)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, str(scratch)), name.replace(" ", "_"))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "score", "kept"], name
    left = {r.doc_id: r for r in docs.collect()}
    assert set(left) == {*range(60), 101, 102, None} and docs.count() == len(left)
    assert all(r.score == 7.5 and r.kept == f"mine {i}" and r.n_chars == len(r.text) for i, r in left.items())
    assert passage not in left[101].text and left[5].text == rows[5][1]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(scratch))
    assert pieces.select("doc_id").distinct().count() == len(left)


def test_only_letters_make_words():
    assert language._words("½ ² Ⅷ 12 _") == [] and language._words("día 2x 漢字") == ["día", "x", "漢字"]
    assert language._words("a\U00010140b \U0001f600c \U00010400") == ["a", "b", "c", "\U00010400"]  # numeral, picture, letter
