"""Every dataset with reference SQL equals DuckDB's answer over the same tables."""

import inspect

import duckdb
import pytest

from tests.conftest import data_dir
from thermograde import jobs, schemas, sqlref
from thermograde.compare import diff_rows

DATASETS = [
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name in set(sqlref.available())
]

FOLDERS = ["odd"]

_duck = {}


def duck(folder):
    if folder not in _duck:
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in schemas.TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(folder)}/{t}.parquet')")
        _duck[folder] = con
    return _duck[folder]


def defaults(fn):
    return {k: v.default for k, v in inspect.signature(fn).parameters.items() if v.default is not inspect.Parameter.empty}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", DATASETS)
def test_matches_reference_sql(spark, name, folder):
    fn = getattr(jobs, name)
    df = fn(spark, data_dir(folder))
    got = [tuple(r) for r in df.collect()]
    res = duck(folder).execute(sqlref.render(name, **defaults(fn)))
    want = res.fetchall()
    assert df.columns == [c[0] for c in res.description]
    only_spark, only_sql = diff_rows(got, want)
    assert not only_spark and not only_sql, (only_spark[:3], only_sql[:3])


def test_every_reference_is_exercised():
    bases = {"graded_readings"}
    assert set(sqlref.available()) - set(DATASETS) <= bases
