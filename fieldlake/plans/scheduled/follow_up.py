"""Track each run's findings in the anomaly ledger and worksheets."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fieldlake.functions.dates import timestamp_ntz_literal
from fieldlake.plans.anomalies import ledger, sheets
from fieldlake.plans.scheduled.form_batch import FormBatch
from fieldlake.sources.csv_files import overwrite_csv
from fieldlake.sources.tables import SCHEMAS

UNRESOLVED_STATUSES = ("open", "reopened")


class FollowUp(FormBatch):
    """A form batch that also maintains ``ledger``, ``sheets`` and ``anomalies_resolution.csv``."""

    name = "follow-up"

    def tasks(self) -> dict[str, Callable[[], None]]:
        return {
            **super().tasks(),
            "ledger": self.merge_ledger,
            "sheets": self.publish_sheets,
        }

    def merge_ledger(self) -> None:
        """Merge this run's findings into the ledger and resolve earlier ones no longer detected."""
        findings_df = self.anomalies()
        cleared_df = self.spark.createDataFrame([], SCHEMAS["anomalies_resolution"])
        if ledger.exists(self.spark, self.root):
            cleared_df = (
                self._entries(UNRESOLVED_STATUSES)
                .filter(col("last_detected_at") < timestamp_ntz_literal(self.run_time))
                .join(findings_df, "resolution_id", "left_anti")
                .select(
                    "resolution_id",
                    "form_id",
                    timestamp_ntz_literal(self.run_time).alias("resolved_at"),
                )
            )
        ledger.merge_load(findings_df, cleared_df, self.stamp, self.root)

    def publish_sheets(self) -> None:
        sheets.write_sheets(self._entries(UNRESOLVED_STATUSES), self.root)
        resolutions_df = self._entries(["resolved"]).select(
            "resolution_id",
            "form_id",
            col("last_resolved_at").alias("resolved_at"),
            lit("no longer found").alias("remark"),
        )
        overwrite_csv(resolutions_df, f"{self.root}/anomalies_resolution.csv")

    def states(self) -> DataFrame:
        """Return every anomaly detected by any run, with its state and an ``on_sheet`` flag."""
        ledger_df = ledger.read_ledger(self.spark, self.root, with_findings=True)
        sheets_df = sheets.read_sheets(self.spark, self.root, ledger_df.schema)
        sheets_df = sheets_df.select("resolution_id", lit(True).alias("on_sheet"))
        states_df = ledger_df.join(sheets_df, "resolution_id", "left").fillna(
            {"on_sheet": False}
        )
        return states_df.select(*ledger_df.columns, "on_sheet")

    def _entries(self, states: tuple[str, ...] | list[str]) -> DataFrame:
        ledger_df = ledger.read_ledger(self.spark, self.root, with_findings=True)
        return ledger_df.filter(col("anomaly_state").isin(*states))
