"""Storage for grouped readings, partitioned by concept and month so that studies benefit from partition pruning."""

import json
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.codes import is_one_of
from wardlens.functions.columns import named_exprs
from wardlens.records import Records, union_all
from wardlens.rules import StudyRules
from wardlens.sinks.files import list_names, read_text, write_text
from wardlens.sinks.versions import VersionedFolder

PARTITION_COLUMNS = ("concept", "chart_month")
MANIFEST_FILE = "_contents.json"


class ConceptStore:
    """A Parquet table partitioned by ``concept`` and ``chart_month``, where writes overwrite entire months."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def write(self, readings: DataFrame, months: Iterable[date] | None = None) -> None:
        """Overwrite the given calendar months (default: all months in ``readings``) with the matching readings.

        Each month is overwritten for all concepts, including those that no longer have readings in it. Files for
        other months are left untouched. Adaptive query execution splits skewed partitions across multiple writers.
        """
        df = readings.withColumn(
            "chart_month", F.expr("trunc(CAST(ts AS DATE), 'MONTH')")
        )
        target_months = [
            date(month.year, month.month, 1).isoformat() for month in months or ()
        ]
        if months is not None:
            df = df.where(is_one_of("string(chart_month)", target_months))

        def write_version(path: str) -> None:
            sorted_df = df.hint("rebalance", *PARTITION_COLUMNS).sortWithinPartitions(
                *PARTITION_COLUMNS, "patient_id", "ts"
            )
            sorted_df.write.partitionBy(*PARTITION_COLUMNS).parquet(path)
            manifest = {
                "schema": df.schema.toDDL(),
                "months": target_months or self._month_folders(path),
            }
            write_text(self.spark, f"{path}/{MANIFEST_FILE}", json.dumps(manifest))

        folder = VersionedFolder(self.spark, self.root)
        folder.publish(folder.last + 1, folder.last + 1, write_version)

    def _month_folders(self, path: str) -> list[str]:
        concept_dirs = list_names(self.spark, path)
        month_dirs = {
            name
            for concept_dir in concept_dirs
            for name in list_names(self.spark, f"{path}/{concept_dir}")
        }
        return sorted(name.removeprefix("chart_month=") for name in month_dirs)

    def read(self) -> DataFrame:
        """Read the latest version of each month. Filters on ``concept`` and ``chart_month`` prune partitions."""
        folder = VersionedFolder(self.spark, self.root)
        seen_months: set[str] = set()
        dfs = []
        for path in map(folder.path, reversed(folder.live())):
            manifest = json.loads(read_text(self.spark, f"{path}/{MANIFEST_FILE}"))
            if not dfs or not seen_months.issuperset(manifest["months"]):
                version_df = self.spark.read.schema(manifest["schema"]).parquet(path)
                dfs.append(
                    version_df.where(
                        ~is_one_of("string(chart_month)", sorted(seen_months))
                    )
                )
                seen_months.update(manifest["months"])
        return union_all(dfs)

    def register(self, view_name: str) -> None:
        """Register the current snapshot as a temp view. The root directory itself also contains superseded months."""
        self.read().createOrReplaceTempView(view_name)

    def records(self, diagnoses: DataFrame, rules: StudyRules) -> Records:
        """Return a study's input records, reading only the partitions for the concepts in ``rules``."""
        readings = self.read()
        chart, labs = (
            readings.where(is_one_of("concept", [group.name for group in groups]))
            for groups in (rules.chart_concepts, rules.lab_concepts)
        )
        return Records(chart, labs, diagnoses)

    def summary(self) -> DataFrame:
        """Return the reading count, distinct patient count, and first and last timestamps per concept and month."""
        agg_exprs = named_exprs(
            readings="count(*)",
            patients="count(DISTINCT patient_id)",
            first_ts="min(ts)",
            last_ts="max(ts)",
        )
        return self.read().groupBy(*PARTITION_COLUMNS).agg(*agg_exprs)
