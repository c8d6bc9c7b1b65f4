"""Jobs that store their result still return a table when the input has no rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tradestream.operators.serving import trade_by_id
from tradestream.plans import store_jobs, stream_jobs
from tradestream.sources.tables import TRADE_TABLES, read_current, read_table, replace_table, table_path

JOBS = [
    store_jobs.trade_table_compaction_job,
    stream_jobs.message_log_to_trade_table_job,
    stream_jobs.message_log_to_mean_history_job,
    stream_jobs.stream_rate_limited_history_job,
    stream_jobs.stream_processor_run_job,
    stream_jobs.trade_stream_restart_job,
    stream_jobs.mean_stream_restart_job,
    stream_jobs.stream_running_average_job,
    stream_jobs.frames_stream_to_trades_job,
    stream_jobs.frames_to_message_log_job,
    stream_jobs.stream_windowed_average_update_job,
    stream_jobs.windowed_mean_correction_job,
    stream_jobs.feed_to_store_run_job,
    store_jobs.trade_table_maintenance_job,
    store_jobs.trade_symbol_repair_job,
    store_jobs.mean_history_repair_job,
]


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name in TRADE_TABLES:
        read_table(spark, data_root("sf0.001"), name).limit(0).write.parquet(table_path(root, name))
    return root


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_job_over_no_rows(spark, empty_root, job):
    result = job(spark, empty_root)
    assert result.columns and result.collect() == []


def test_stored_symbols_of_digits_stay_text(spark, tmp_path):
    rows = [("0700", 1), ("0005", 2)]
    replace_table(spark.createDataFrame(rows, "symbol string, n long"), str(tmp_path), partition_by=["symbol"])
    assert sorted(map(tuple, read_current(spark, str(tmp_path)).collect())) == sorted(rows)


def test_lookup_by_id_reaches_the_scan(spark, root):
    writes = read_table(spark, root, "trade_writes")
    some = writes.orderBy(F.desc("write_seq")).first()
    found = trade_by_id(writes, some.uuid)
    assert "EqualTo(uuid," in found._jdf.queryExecution().executedPlan().toString()
    assert [r.uuid for r in found.collect()] == [some.uuid]
