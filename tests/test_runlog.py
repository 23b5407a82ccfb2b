"""The run log: the driver-side choice of a table's last mark agrees with the report."""

import os
import tempfile

from stratum.operators.runlog import RunLog, last_watermark
from stratum.plans.exports import RetailExport


def test_mirror_agrees_with_last_watermark_report(spark, sf001):
    runs = RetailExport(spark, sf001).load_runs()
    log = RunLog.create(spark, os.path.join(tempfile.mkdtemp(prefix="runlog-"), "_runs"), runs)
    report = {r["table_name"]: (r["run_id"], r["watermark_value"]) for r in last_watermark(runs).collect()}
    for table, (run_id, mark) in report.items():
        chosen = log.last_success(table)
        assert (chosen["run_id"], chosen["watermark_value"]) == (run_id, mark)
    assert log.own_successful_run_ids("bronze_orders") == []


def test_runs_are_logged_running_then_final(spark):
    log = RunLog.create(spark, os.path.join(tempfile.mkdtemp(prefix="runlog-"), "_runs"))
    ok = log.audited("t", lambda run_id: {"rows": 3})
    try:
        log.audited("t", lambda run_id: 1 / 0)
    except ZeroDivisionError:
        pass
    rows = {r["run_id"]: r for r in log.runs().collect()}
    assert rows[ok["run_id"]]["status"] == "success" and rows[ok["run_id"]]["rows_loaded"] == 3
    failed = rows[ok["run_id"] + 1]
    assert failed["status"] == "failed" and "ZeroDivisionError" in failed["error_message"]
    assert log.own_successful_run_ids("t") == [ok["run_id"]]
