"""The three input datasets of every study: chart entries, lab results and diagnoses."""

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

KINDS = ("chart", "lab", "diagnosis")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


class Records(NamedTuple):
    """Chart entries, lab results and diagnoses, as batch or streaming DataFrames.

    All three have ``patient_id`` and ``code``; chart and labs also have ``ts`` (timezone-naive) and ``value``.
    *Grouped* records add a ``concept`` column and contain only valid readings. Duplicate rows are significant: they
    contribute to counts and means. Records are pooled across a patient's stays.
    """

    chart: DataFrame
    labs: DataFrame
    diagnoses: DataFrame

    @property
    def readings(self) -> DataFrame:
        """The union of chart and lab records, which have a timestamp and a value."""
        return union_all([self.chart, self.labs])

    def stacked(self) -> DataFrame:
        """Union all records into one DataFrame with a leading ``kind`` discriminator column."""
        return union_all(
            df.selectExpr(f"'{kind}' AS kind", "*") for kind, df in zip(KINDS, self)
        )

    @classmethod
    def from_stacked(cls, df: DataFrame) -> "Records":
        chart, labs, diagnoses = (
            df.where(f"kind = '{kind}'").drop("kind") for kind in KINDS
        )
        return cls(chart, labs, diagnoses.drop("ts", "value"))
