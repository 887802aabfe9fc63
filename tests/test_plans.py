"""Test physical plan properties that determine job performance on a cluster."""

import re

import pytest

from fieldlake.plans.consent.history import overwrite_snapshot_partitions
from fieldlake.plans.registry import QUERIES
from fieldlake.plans.runs.events import get_failure_alerts
from fieldlake.plans.runs.failures import select_report_events
from fieldlake.session import session_settings
from fieldlake.sources.storage import list_names
from fieldlake.sources.tables import read_table, read_tables, table_path
from fieldlake.sources.workspace import get_checkpoint_dir


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query_name: str) -> str:
        QUERIES[query_name](spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


def test_consent_metrics_use_single_scan_without_shuffle(plan_of):
    plan = plan_of("icf_monitoring")
    assert (count_plan_nodes(plan, "Scan"), count_plan_nodes(plan, "Exchange")) == (
        1,
        0,
    )
    assert "most_recent_visit" not in plan


def test_history_lookup_prunes_partitions_without_checkpointing(
    spark, awkward_dir, tmp_path, capsys
):
    overwrite_snapshot_partitions(
        read_table(spark, awkward_dir, "icf_hist"), table_path(tmp_path, "icf_hist")
    )
    checkpoints_before = list_names(spark, get_checkpoint_dir(spark))
    QUERIES["history_lookup"](spark, str(tmp_path)).explain("formatted")
    assert re.search(r"PartitionFilters: \[run_date#\d+ IN", capsys.readouterr().out)
    assert list_names(spark, get_checkpoint_dir(spark)) == checkpoints_before


def test_only_events_of_alerted_runs_are_deduplicated(spark, awkward_dir, capsys):
    events_df, history_df = read_tables(
        spark, awkward_dir, "status_events", "execution_history"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        select_report_events(get_failure_alerts(events_df), history_df).explain()
    above_join, below_join = capsys.readouterr().out.split("LeftSemi")
    assert (
        "Aggregate" in above_join
        and "Aggregate" not in below_join
        and below_join.count("FileScan") == 2
    )


def test_followup_list_pushes_down_latest_run_date_filter(plan_of):
    assert "EqualTo(run_date,2023-11-30)" in plan_of("icf_followup_list")


def test_current_versions_prune_columns_and_aggregate_before_shuffle(plan_of):
    plan = plan_of("form_submissions_history")
    assert "answers" not in plan
    assert "partial_max_by" in plan


def test_failure_alerts_push_down_status_filter(plan_of):
    assert "EqualTo(detail.status,FAILED)" in plan_of("failure_alerts")


def test_form_file_filter_prunes_body_column(plan_of):
    assert "body" not in plan_of("form_file_filter")


def test_execution_summary_prunes_cause_column(plan_of):
    assert "cause" not in plan_of("execution_summary")


def test_reconciliation_shuffles_each_store_once(plan_of):
    assert count_plan_nodes(plan_of("reconcile_by_id"), "Exchange") == 2
