"""Every job with a SQL statement beside it must return the same rows as DuckDB at sf0.01."""

from __future__ import annotations

import importlib
import inspect
import os
import pkgutil

import pytest

import beanline.plans as plans
from tests.conftest import data_root, duck_for
from tests.compare import assert_same_rows, duck_rows, spark_rows


def _pairs():
    out = []
    for info in pkgutil.iter_modules(plans.__path__):
        mod = importlib.import_module(f"beanline.plans.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if fn.__module__ == mod.__name__ and isinstance(sql, str) and not name.startswith("_"):
                out.append(pytest.param(fn, sql, id=name))
    return out


@pytest.mark.parametrize("job, sql", _pairs())
def test_job_matches_sql(spark, sf_dir, duck, job, sql):
    df = job(spark, sf_dir)
    assert_same_rows(spark_rows(df), duck_rows(duck, sql), columns=df.columns)


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck_for(odd_dir)


@pytest.mark.parametrize("job, sql", _pairs())
def test_job_matches_sql_on_odd_rows(spark, odd_dir, odd_duck, job, sql):
    """The small copy with nulls, repeated rows and repeated keys."""
    df = job(spark, odd_dir)
    assert_same_rows(spark_rows(df), duck_rows(odd_duck, sql), columns=df.columns)
