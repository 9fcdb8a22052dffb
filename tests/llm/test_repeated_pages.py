"""Pages delivered repeatedly, made up for the test, larger than a segment."""

import hashlib

from somnus.llm import jobs


def test_every_row_of_a_repeated_page_has_a_record(spark, scratch):
    large, copied = "".join(map(str, range(40_000))), "same " * 400
    rows = [(1, large), (1, large), (1, large), (2, copied), (3, copied), (3, copied), (4, None), (4, None), (None, large)]
    spark.createDataFrame([(i, f"http://x/{i}", t) for i, t in rows], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = sorted(tuple(r) for r in jobs.warc_job(spark, str(scratch)).select("page_id", "payload_digest", "record_type", "refers_to").collect())
    digest = lambda t: hashlib.sha1((t or "").encode()).hexdigest()
    assert got == [(i, digest(t), *(("revisit", 3) if i == 2 else ("response", None))) for i, t in rows if i]
