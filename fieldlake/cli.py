"""Run the study's data jobs. Timestamps are in UTC, formatted like 2023-11-30T21:00."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fieldlake.errors import InvalidInput, RunFailed
from fieldlake.plans.anomalies import digest as anomalies_digest
from fieldlake.plans.anomalies import ledger, sheets
from fieldlake.plans.consent import current, history, metrics, snapshot
from fieldlake.plans.forms import catalog, cleaning
from fieldlake.plans.forms import digest as forms_digest
from fieldlake.plans.forms.manual_files import import_manual_files
from fieldlake.plans.registry import QUERIES
from fieldlake.plans.reports import exports
from fieldlake.plans.reports.analyst_sql import register_analyst_tables
from fieldlake.plans.runs.events import MONITORED_STATE_MACHINES
from fieldlake.plans.scheduled.daily_updates import read_outbox, run_daily_updates
from fieldlake.plans.scheduled.extract_and_detect import run_extract_and_detect
from fieldlake.plans.scheduled.follow_up import FollowUp
from fieldlake.plans.scheduled.form_batch import FormBatch
from fieldlake.plans.scheduled.nightly import Night
from fieldlake.plans.submissions import backup, loading, stores
from fieldlake.plans.submissions.versions import (
    get_current_versions,
    get_versions_as_of,
)
from fieldlake.session import build_session
from fieldlake.sources.bucket import read_bucket
from fieldlake.sources.tables import read_table, read_tables, table_path
from fieldlake.streaming import alerts, anomalies, consent, runs, submissions
from fieldlake.streaming.runner import read_stream

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], DataFrame | None]

# Maps each streaming table to the function that starts its query and to its source tables.
STREAMS = {
    "submission-counts": (submissions.keep_counts, ["submissions"]),
    "submission-latest": (submissions.keep_latest, ["submissions"]),
    "findings": (anomalies.keep_findings, ["submissions"]),
    "resolution-matches": (
        anomalies.keep_matches,
        ["anomalies_detection", "anomalies_resolution"],
    ),
    "overdue-consents": (consent.keep_overdue_notices, ["icf_hist"]),
    "run-states": (runs.keep_run_states, ["status_events"]),
    "failure-rates": (runs.keep_failure_rates, ["status_events"]),
    "alert-bursts": (runs.keep_bursts, ["status_events"]),
}

# The reader for each output table. Those in TIMED_READERS also need an as-of time.
READERS = {
    "submission-counts": submissions.read_counts,
    "submission-latest": submissions.read_latest,
    "findings": anomalies.read_findings,
    "overdue-consents": consent.read_overdue_notices,
    "failure-rates": runs.read_failure_rates,
    "alert-bursts": runs.read_bursts,
    "ledger": ledger.read_ledger,
    "consent-states": current.current_states,
    "visits": lambda spark, path: loading.visit_table(spark, f"{path}/visits").read(),
    "people": lambda spark, path: loading.read_individuals(
        loading.individual_table(spark, f"{path}/people")
    ),
}
TIMED_READERS = {
    "resolution-matches": anomalies.read_matches,
    "run-states": runs.read_run_states,
}


def _utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


_ARGUMENTS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "statement": {"help": "Spark SQL"},
    "stream": {"choices": sorted(STREAMS)},
    "table": {"choices": sorted(READERS | TIMED_READERS)},
    "folder": {"help": "the folder that the table's job writes to"},
    "--now": {"type": _utc_time, "help": f"needed for {' and '.join(TIMED_READERS)}"},
    "--forms": {
        "help": "the output of refresh-catalog, to use as the tables of clean_form"
    },
    "--manual": {"help": "the output of import-files, to use as tables of ext_data"},
    "--files": {
        "required": True,
        "help": "the folder of CSV files that people deliver by hand",
    },
    "--as-of": {
        "type": _utc_time,
        "help": "the time that a dated query is to report on",
    },
    "--data": {"required": True, "help": "the folder that holds <table>.parquet"},
    "--out": {"required": True, "help": "the folder that the job writes to"},
    "--save": {
        "help": "a new folder to write the result to as Parquet, instead of showing it"
    },
    "--time": {
        "required": True,
        "type": _utc_time,
        "help": "the time that the run is for",
    },
    "--night": {"required": True, "type": date.fromisoformat},
    "--bucket": {
        "required": True,
        "help": "the folder tree <site>/clean-form/<form>/...",
    },
    "--detections": {
        "required": True,
        "help": "the CSV file or folder of detected anomalies",
    },
    "--resolutions": {
        "required": True,
        "help": "the CSV file or folder of resolutions",
    },
    "--catalog": {
        "help": "a JSON catalog of named queries; the standard exports if left out"
    },
    "--old": {
        "required": True,
        "help": "the store from before the server was restored",
    },
    "--new": {"required": True, "help": "the store that pulls have gone to since"},
    "--backups": {"required": True, "help": "the folder of backups"},
    "--load": {"required": True, "help": "a name for this load"},
    "--events": {
        "required": True,
        "help": "the folder that status events land in as JSON",
    },
    "--watch": {
        "nargs": "+",
        "default": MONITORED_STATE_MACHINES,
        "metavar": "MACHINE",
    },
    "--interval": {
        "help": "such as '1 minute', to keep running; else stop when caught up"
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on bad input instead of setting it aside",
    },
}

_COMMANDS: dict[Command, tuple[str, ...]] = {}


def _register_command(*arg_names: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[handler] = arg_names
        return handler

    return register


def _run_scheduled_job(
    job_cls: type[FormBatch], spark: SparkSession, options: Options
) -> FormBatch:
    return job_cls(
        spark, options.time, partial(read_table, spark, options.data), options.out
    )


@_register_command("name", "--data", "--as-of", "--save")
def query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a predefined query."""
    query_fn = QUERIES[options.name]
    as_of = options.as_of
    if as_of is None:
        return query_fn(spark, options.data)
    time_args = {"now": as_of, "run_time": as_of, "today": as_of.date()}
    kwargs = {
        name: time_args[name]
        for name in inspect.signature(query_fn).parameters
        if name in time_args
    }
    if not kwargs:
        raise InvalidInput(f"{options.name} does not depend on a time")
    return query_fn(spark, options.data, **kwargs)


@_register_command("statement", "--data", "--forms", "--manual", "--save")
def sql(spark: SparkSession, options: Options) -> DataFrame:
    """Run SQL against the clean_form, metadata and ext_data schemas."""
    register_analyst_tables(spark, options.data, options.forms, options.manual)
    return spark.sql(options.statement)


@_register_command("--data", "--forms", "--manual", "--out", "--catalog")
def export_catalog(spark: SparkSession, options: Options) -> DataFrame:
    """Overwrite the Parquet export of every query in a catalog."""
    entries = exports.read_catalog(spark, options.catalog)
    register_analyst_tables(spark, options.data, options.forms, options.manual)
    exports.run_catalog(spark, entries, options.out)
    return exports.describe_exports(spark, entries, options.out)


@_register_command("--data", "--time", "--out")
def form_batch(spark: SparkSession, options: Options) -> None:
    """Extract, clean, validate, publish and check the forms ingested as of the given time."""
    _run_scheduled_job(FormBatch, spark, options).run()


@_register_command("--data", "--time", "--out")
def follow_up(spark: SparkSession, options: Options) -> None:
    """Run the form batch and sync the ledger and worksheets with its findings."""
    _run_scheduled_job(FollowUp, spark, options).run()


@_register_command("--data", "--time", "--out")
def nightly(spark: SparkSession, options: Options) -> DataFrame:
    """Run the form batch, the consent snapshot and metrics, the reports and the analysis."""
    nightly_job = _run_scheduled_job(Night, spark, options)
    nightly_job.run()
    return nightly_job.products()


@_register_command("--data", "--time", "--out")
def report(spark: SparkSession, options: Options) -> None:
    """Rebuild the monitoring reports from the forms and snapshot in the output directory."""
    _run_scheduled_job(Night, spark, options).reports()


@_register_command("--data", "--time", "--out")
def analyse(spark: SparkSession, options: Options) -> None:
    """Rebuild the study's analysis from the forms in the output directory."""
    _run_scheduled_job(Night, spark, options).analysis()


@_register_command("--files", "--out")
def import_files(spark: SparkSession, options: Options) -> None:
    """Import a directory of CSV files as ext_data tables."""
    print(
        *import_manual_files(spark, options.files, options.out).tables.values(),
        sep="\n",
    )


@_register_command("--data", "--out", "--strict")
def export_consent_metrics(spark: SparkSession, options: Options) -> None:
    """Overwrite the export of the consent monitoring metrics."""
    snapshots_df = read_table(spark, options.data, "icf_hist")
    output_dir = options.out
    metrics.export_metrics(
        snapshots_df,
        f"{output_dir}/metrics",
        f"{output_dir}/unreadable_dates",
        options.strict,
    )


@_register_command("--data", "--time", "--out")
def extract_and_detect(spark: SparkSession, options: Options) -> DataFrame:
    """Publish the forms ingested as of the given time to CSV, then check them against the rules."""
    load_table = partial(read_table, spark, options.data)
    return run_extract_and_detect(spark, options.time, load_table, options.out)


@_register_command("--data", "--time", "--out")
def clean_forms(spark: SparkSession, options: Options) -> DataFrame:
    """Publish all form files, corrected but not validated, along with the correction log."""
    rules_df, corrections_df, resolutions_df = read_tables(
        spark,
        options.data,
        "anomaly_rules",
        "anomalies_correction",
        "anomalies_resolution",
    )
    submissions_df = get_versions_as_of(
        read_table(spark, options.data, "submissions"), options.time
    )
    corrections_df = cleaning.filter_corrections_as_of(corrections_df, options.time)
    return cleaning.publish_clean_forms(
        submissions_df, rules_df, corrections_df, resolutions_df, options.out
    )


@_register_command("--bucket", "--out")
def refresh_catalog(spark: SparkSession, options: Options) -> None:
    """Load the bucket's form files into the clean_form tables."""
    files_df = read_bucket(spark, options.bucket, catalog.is_table_file())
    print(*catalog.refresh_form_tables(files_df, options.out).values(), sep="\n")


@_register_command("--bucket", "--time", "--out", "--strict")
def digest_forms(spark: SparkSession, options: Options) -> DataFrame:
    """Count each form file's submissions in total, today and in the past week."""
    return forms_digest.publish_digest(
        spark, options.bucket, options.time, options.out, options.strict
    )


@_register_command("--detections", "--resolutions", "--out")
def digest_anomalies(spark: SparkSession, options: Options) -> DataFrame:
    """Summarize detected and resolved anomalies."""
    return anomalies_digest.publish_digest(
        spark, options.detections, options.resolutions, f"{options.out}/digest"
    )


@_register_command("--bucket", "--detections", "--resolutions", "--time", "--out")
def daily_updates(spark: SparkSession, options: Options) -> DataFrame:
    """Run the form and anomaly digests and write their messages to an outbox."""
    run_daily_updates(
        spark,
        options.time,
        options.bucket,
        options.detections,
        options.resolutions,
        options.out,
    )
    return read_outbox(spark, options.out, options.time.date()).drop("payload")


@_register_command("--data", "--out")
def publish_sheets(spark: SparkSession, options: Options) -> None:
    """Overwrite the worksheets of open anomalies."""
    anomaly_dfs = read_tables(
        spark, options.data, "anomalies_detection", "anomalies_resolution"
    )
    sheets.publish_sheets(*anomaly_dfs, options.out)


@_register_command("--data", "--load", "--out")
def merge_ledger(spark: SparkSession, options: Options) -> None:
    """Merge a batch of detections and resolutions into the anomaly ledger."""
    anomaly_dfs = read_tables(
        spark, options.data, "anomalies_detection", "anomalies_resolution"
    )
    ledger.merge_load(*anomaly_dfs, options.load, options.out)


@_register_command("--data", "--out")
def merge_safety(spark: SparkSession, options: Options) -> None:
    """Merge the ingested safety submissions into the visits and people tables."""
    submissions_df, visits_df, individuals_df = read_tables(
        spark, options.data, "submissions", "form_safety", "safety_repeat_individual"
    )
    changes_df = get_current_versions(submissions_df)
    output_dir = options.out
    loading.upsert_visits(
        loading.visit_table(spark, f"{output_dir}/visits", visits_df), changes_df
    )
    loading.replace_individuals(
        loading.individual_table(spark, f"{output_dir}/people", individuals_df),
        changes_df,
    )


@_register_command("--data", "--out")
def merge_consent_states(spark: SparkSession, options: Options) -> None:
    """Merge a batch of snapshots into the table of each participant's latest consent state."""
    current.merge_snapshots(read_table(spark, options.data, "icf_hist"), options.out)


@_register_command("--data", "--night", "--out")
def append_snapshot(spark: SparkSession, options: Options) -> None:
    """Build a nightly consent snapshot from the forms and write it to the history table."""
    snapshot_fn = partial(snapshot.take_snapshot, spark, options.data)
    output_dir = options.out
    history.store_nightly_snapshot(
        spark,
        options.night,
        snapshot_fn,
        table_path(output_dir, "icf_hist"),
        f"{output_dir}/attempts",
    )


@_register_command("--old", "--new", "--out")
def reconcile(spark: SparkSession, options: Options) -> DataFrame:
    """Reconcile the old and new submission stores."""
    reconciled_df = stores.reconcile_folders(
        spark, options.old, options.new, f"{options.out}/reconciled"
    )
    return reconciled_df.groupBy("found_in", "lost_edit").count()


@_register_command("--data", "--time", "--backups")
def back_up(spark: SparkSession, options: Options) -> None:
    """Create a backup of the submissions as of the given time."""
    submissions_df = read_table(spark, options.data, "submissions")
    backup.take_backup(submissions_df, options.time, options.backups)


@_register_command("--backups", "--time", "--save")
def restore(spark: SparkSession, options: Options) -> DataFrame:
    """Restore the backup taken at the given time."""
    return backup.restore_backup(spark, options.backups, options.time)


@_register_command("stream", "--data", "--out", "--interval")
def keep(spark: SparkSession, options: Options) -> None:
    """Run a streaming query that updates a table as files arrive in its source directories."""
    start_query, source_tables = STREAMS[options.stream]
    input_dfs = [
        read_stream(spark, table_path(options.data, table), table)
        for table in source_tables
    ]
    if start_query is anomalies.keep_findings:
        input_dfs.append(read_table(spark, options.data, "anomaly_rules"))
    start_query(*input_dfs, options.out, options.interval).awaitTermination()


@_register_command("table", "folder", "--now", "--save")
def read(spark: SparkSession, options: Options) -> DataFrame:
    """Read a table maintained by a streaming query or merge job."""
    if options.table in READERS:
        return READERS[options.table](spark, options.folder)
    if options.now is None:
        raise InvalidInput(f"{options.table} needs --now")
    return TIMED_READERS[options.table](spark, options.folder, options.now)


@_register_command("--events", "--data", "--out", "--interval", "--watch")
def report_failures(spark: SparkSession, options: Options) -> None:
    """Create an alert for each failure of a monitored state machine and send it to the outbox."""
    history_path = table_path(options.data, "execution_history")
    streaming_query = alerts.queue_failure_reports(
        read_stream(spark, options.events, "status_events", "json"),
        history_path,
        options.out,
        options.interval,
        options.watch,
    )
    alerts.forward_while_running(spark, streaming_query, options.out)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fieldlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arg_names in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, save=None)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    try:
        result_df = options.run(
            build_session(f"fieldlake {options.run.__name__}"), options
        )
    except (InvalidInput, RunFailed) as error:
        print(f"fieldlake: {error}", file=sys.stderr)
        return 1
    if options.save:
        result_df.write.parquet(options.save)
    elif result_df is not None:
        result_df.show(50, truncate=60)
    return 0
