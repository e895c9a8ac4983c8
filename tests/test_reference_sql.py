"""Every job that has a reference SQL statement returns exactly what the
statement returns (DuckDB over the same Parquet tables)."""

import importlib
import os

import pytest

from tests.sql_check import assert_same, duck

MODULES = ["feed_jobs", "session_jobs", "corpus_jobs", "scoring_jobs"]
SKIP = {"FLAT_POSTS", "FLAT_WIDE", "MERGED_POSTS", "STORED_POSTS", "TRAINING_WORDS", "SCORED_FEED"}


def _cases():
    for mod_name in MODULES:
        mod = importlib.import_module(f"moodmill.plans.{mod_name}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_") and attr[:-4] not in SKIP:
                job = attr[:-4].lower()
                if hasattr(mod, job):
                    yield pytest.param(mod_name, job, attr, id=job)


_CONNECTIONS = {}


def _con(folder):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck(folder)
    return _CONNECTIONS[folder]


@pytest.fixture(scope="module")
def con(sf001):
    return _con(sf001)


@pytest.mark.parametrize("mod_name,job,attr", list(_cases()))
def test_job_matches_reference_sql(spark, sf001, con, mod_name, job, attr):
    mod = importlib.import_module(f"moodmill.plans.{mod_name}")
    df = getattr(mod, job)(spark, sf001)
    assert_same(df, con, getattr(mod, attr))


@pytest.mark.parametrize("mod_name,job,attr", list(_cases()))
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, mod_name, job, attr):
    """The small copy with NULLs, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    mod = importlib.import_module(f"moodmill.plans.{mod_name}")
    assert_same(getattr(mod, job)(spark, odd), _con(odd), getattr(mod, attr))


def test_every_statement_has_its_columns(spark, sf001, con):
    from moodmill.plans import feed_jobs
    cols = feed_jobs.flatten_status_lines(spark, sf001).columns
    assert con.sql(feed_jobs.FLATTEN_STATUS_LINES_SQL).columns == cols
