"""Spark jobs against their reference SQL on the study tables (DuckDB)."""

import math

import duckdb
import pytest

from somnus.plans import features as P
from somnus.plans import ingest as I
from somnus.plans.reference_sql import REFERENCE_SQL

TABLES = ("night_recordings", "edf_files", "stage_codebook")
JOBS = {name: getattr(P, f"{name}_job", None) or getattr(I, f"{name}_job") for name in REFERENCE_SQL}


def _duck(folder):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-15)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def _rows(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    got_df = JOBS[name](spark, str(data_dir / folder))
    columns = got_df.columns
    got = _rows([r.asDict() for r in got_df.collect()], columns)
    ref = _duck(data_dir / folder).execute(REFERENCE_SQL[name]).df()
    assert list(ref.columns) == columns
    want = _rows([{c: (v.tolist() if hasattr(v, "tolist") else v) for c, v in row.items()} for row in ref.to_dict("records")], columns)
    assert len(got) == len(want)
    # Sort on keys, then compare values with a tolerance.
    mismatches = [(g, w) for g, w in zip(got, want) if not all(_same(x, y) for x, y in zip(g, w))]
    assert not mismatches[:3]
