"""Streaming ingestion of chart extract lines into typed readings mapped to concepts."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.concepts import group_codes
from wardlens.rules import ORIGINAL, StudyRules
from wardlens.sinks.batches import AppendTable
from wardlens.sources.extracts import parse_extract
from wardlens.streaming.job import StreamJob


class ExtractIngest(StreamJob):
    """Parses a stream of lines, appending valid readings to ``result`` and malformed lines to ``quarantine``.

    Only the items in ``codes`` are parsed. Columns that identify a line, such as ``line_id`` or ``file_path``, are
    kept in both tables. The job is stateless and requires no shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        codes: DataFrame,
        rules: StudyRules = ORIGINAL,
    ) -> None:
        super().__init__(spark, root, rules)
        self.codes = codes
        self.result = AppendTable(spark, f"{root}/result")
        self.quarantine = AppendTable(spark, f"{root}/quarantine")

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        return parse_extract(lines_df, "chart", self.codes)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            rejected_df = batch_df.where("reason IS NOT NULL").drop(
                "patient_id", "code", "ts", "value"
            )
            readings_df = group_codes(
                batch_df.where("reason IS NULL"), self.rules.chart_concepts
            )
            self.quarantine.append(batch_id, rejected_df)
            self.result.append(
                batch_id, readings_df.drop("kind", "line", "code", "reason")
            )
        finally:
            batch_df.unpersist()

    def read(self) -> DataFrame:
        return self.result.read()
