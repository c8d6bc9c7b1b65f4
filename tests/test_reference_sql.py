"""Every job that has reference SQL returns exactly the rows DuckDB computes from the same tables.

Checked on the regular tables and on the small odd copy, which holds nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_root, duck_over, rows_of_duck, rows_of_spark
from tradestream.plans.sql_statements import jobs_with_reference_sql

# The streaming running mean replays the whole write log through a live query;
# it is covered with the other streaming jobs on the smallest tables.
_CASES = {k: v for k, v in jobs_with_reference_sql().items() if k != "stream_running_average"}
_DUCKS = {}


def _duck(folder):
    if folder not in _DUCKS:
        _DUCKS[folder] = duck_over(folder)
    return _DUCKS[folder]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(_CASES))
def test_job_matches_reference_sql(spark, scale, name):
    folder = data_root(scale)
    job, sql = _CASES[name]
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(_duck(folder), sql))
