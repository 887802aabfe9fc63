"""Nightly pipeline: form batch, consent snapshot and metrics, reports and analysis."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from fieldlake.plans.consent import history, metrics, snapshot
from fieldlake.plans.reports import analysis, monitoring
from fieldlake.plans.scheduled.form_batch import FormBatch
from fieldlake.sources.sinks import overwrite_parquet
from fieldlake.sources.tables import read_table, table_path
from fieldlake.sources.workspace import staged


class Night(FormBatch):
    """A form batch followed by the downstream jobs that consume its output.

    The snapshot is written as one date partition of ``icf_hist`` under the output root, and the
    other outputs go to ``nights/<date>``. Data for other dates is left unchanged.
    """

    name = "night"

    def tasks(self) -> dict[str, Callable[[], None]]:
        steps = (self.snapshot, self.icf_metrics, self.reports, self.analysis)
        return {**super().tasks(), **{step.__name__: step for step in steps}}

    def snapshot(self) -> None:
        snapshot_df = snapshot.derive_snapshot(
            self.accepted(), self.load_table, self.run_time.date()
        )
        history.overwrite_snapshot_partitions(
            snapshot_df, table_path(self.root, "icf_hist")
        )

    def icf_metrics(self) -> None:
        paths = self._product("icf_metrics"), self._product("unreadable_dates")
        metrics.export_metrics(self._tonight(), *paths)

    def reports(self) -> None:
        findings = self.anomalies()
        with staged(
            monitoring.deduplicate_anomalies(findings, resolutions=findings.limit(0))
        ) as anomalies:
            reports_dir = self._product("reports")
            monitoring.publish_reports(
                self.accepted(), self._tonight(), anomalies, reports_dir
            )

    def analysis(self) -> None:
        estimates = analysis.analyse_study(
            self.accepted(), self.load_table, self.run_time.date()
        )
        overwrite_parquet(estimates, self._product("analysis"))

    def products(self) -> DataFrame:
        """Return the row count and a headline metric for each output of the run date."""
        read = self.spark.read.parquet
        overall_cases = F.sum(when(col("stratum") == "all", col("cases")))
        outputs = {
            "snapshot": (self._tonight(), count("safety_icf_status")),
            "icf_metrics": (
                read(self._product("icf_metrics")),
                count("metric_aging_group"),
            ),
            "analysis": (read(self._product("analysis")), overall_cases),
        }
        for name in monitoring.REPORTS:
            report = monitoring.unpivot_report(read(self._product(f"reports/{name}")))
            outputs[name] = (report, F.sum("amount"))
        summaries = [
            df.agg(
                lit(self.run_time.date()).alias("run_date"),
                lit(name).alias("product"),
                count("*").alias("row_count"),
                zeroifnull(headline_metric).alias("headline"),
            )
            for name, (df, headline_metric) in outputs.items()
        ]
        return reduce(DataFrame.union, summaries)

    def _tonight(self) -> DataFrame:
        snapshots = read_table(self.spark, self.root, "icf_hist")
        return snapshots.filter(col("run_date") == self.run_time.date().isoformat())

    def _product(self, name: str) -> str:
        return f"{self.root}/nights/{self.run_time.date()}/{name}"
