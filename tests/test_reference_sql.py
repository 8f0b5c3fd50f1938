"""Every job that has reference SQL returns exactly what DuckDB returns over the same tables."""

import importlib
import pkgutil
from pathlib import Path

import pytest

import rivulet.plans
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

SQL_DIR = Path(rivulet.plans.__file__).parent / "sql"
SQL_FILES = sorted(SQL_DIR.glob("*.sql"))


def job(name):
    for m in pkgutil.iter_modules(rivulet.plans.__path__):
        mod = importlib.import_module(f"rivulet.plans.{m.name}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


def check(spark, data_dir, sql_file):
    cols, got = rows_of_spark(job(sql_file.stem)(spark, data_dir))
    dcols, want = rows_of_duck(duck(data_dir), sql_file.read_text())
    assert cols == dcols
    assert len(got) > 0 or len(want) == 0
    problems = diff(got, want)
    assert not problems, problems


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_matches_reference_sql(spark, sf001, sql_file):
    check(spark, sf001, sql_file)


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, sql_file):
    """The same on the small tables full of nulls, repeated rows and repeated keys."""
    check(spark, odd_dir, sql_file)
