"""Every job that has SQL stating its result is compared with DuckDB running that SQL.

Jobs are found in the plan modules by convention: a function ``name`` with
a module constant ``NAME_SQL``. They run on the smallest scale and on the
table copy with nulls, repeated rows and repeated keys. Jobs built on the
chunked scan also run with tiny chunks, so the carry between chunks of a
hot key is exercised.
"""

import importlib
import inspect
import os
import pkgutil

import pytest

import tidepool.plans
from tidepool.testing import diff, duckdb_connection, spark_rows, sql_rows


def _cases():
    out = []
    for info in pkgutil.iter_modules(tidepool.plans.__path__):
        mod = importlib.import_module(f"tidepool.plans.{info.name}")
        for name, value in vars(mod).items():
            if name.endswith("_SQL") and isinstance(value, str):
                fn = getattr(mod, name[:-4].lower(), None)
                if callable(fn):
                    out.append((f"{info.name}.{fn.__name__}", fn, value))
    return sorted(out, key=lambda c: c[0])


CASES = _cases()


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, case, which):
    _, fn, sql = case
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    expected = sql_rows(duckdb_connection(d), sql)
    got = spark_rows(fn(spark, d))
    assert got == expected, diff(got, expected)


CHUNKED = [c for c in CASES if "rows_per_chunk" in inspect.signature(c[1]).parameters]


@pytest.mark.parametrize("case", CHUNKED, ids=[c[0] for c in CHUNKED])
def test_chunked_scan_matches_sql(spark, case):
    _, fn, sql = case
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    expected = sql_rows(duckdb_connection(d), sql)
    got = spark_rows(fn(spark, d, rows_per_chunk=40))
    assert got == expected, diff(got, expected)
