"""Streaming jobs that upsert the latest row for each series day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from demandloom.columns import SERIES_DAY_KEY
from demandloom.operators import corrections, csv_lines
from demandloom.operators.joins import get_latest_per_key
from demandloom.schemas import PANEL_SCHEMA, SCHEMAS
from demandloom.scratch import cached
from demandloom.sources.outputs import OutputFolder, resolve_output_folder
from demandloom.sources.quarantine import quarantine_reports
from demandloom.sources.tables import stream_table
from demandloom.streaming.live_table import LiveTable


class LoadedPanel(LiveTable):
    """Parses CSV lines into typed rows, keeping the highest accepted `line_id` per series day."""

    def __init__(self, folder: OutputFolder):
        super().__init__(folder)
        schema = StructType([*PANEL_SCHEMA, SCHEMAS["panel_lines"]["line_id"]])
        self.result = self.table(
            "panel", schema, SERIES_DAY_KEY, precedence=["line_id"]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(csv_lines.classify_lines(batch)) as lines:
            self.folder.write(
                f"quarantine/batch={batch_id}", csv_lines.get_rejected_lines(lines)
            )
            accepted = csv_lines.get_accepted_rows(lines)
            self.result.upsert(
                batch_id, get_latest_per_key(accepted, SERIES_DAY_KEY, ["line_id"])
            )


class LatestReadings(LiveTable):
    """Maintains the latest report per series day. Batches are written without reading the table."""

    def __init__(self, folder: OutputFolder):
        super().__init__(folder)
        schema = StructType(
            [SCHEMAS["stock_reports"][name] for name in corrections.REPORT_COLUMNS]
        )
        self.result = self.table(
            "readings", schema, SERIES_DAY_KEY, corrections.PRECEDENCE
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        quarantine_reports(corrections.unusable_reports(batch), self.folder)
        self.result.upsert(batch_id, corrections.winning_reports(batch))


def stream_csv_drops(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest CSV lines as they arrive, keeping one typed row per series day."""
    table = LoadedPanel(resolve_output_folder(spark, "stream_csv_drops", out_dir))
    return table.run(stream_table(spark, data_dir, "panel_lines"), every)


def stream_report_upserts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest readings for each series day from the stream of reports and corrections."""
    table = LatestReadings(
        resolve_output_folder(spark, "stream_report_upserts", out_dir)
    )
    return table.run(stream_table(spark, data_dir, "stock_reports"), every)
