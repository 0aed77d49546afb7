"""Map item IDs and diagnosis codes to clinical concepts. Rules compile to filters, so no shuffle is needed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.codes import group_name, in_any_group, is_one_of
from wardlens.functions.text import is_finite
from wardlens.operators.joins import Lookup
from wardlens.records import Records
from wardlens.rules import CodeGroup, StudyRules

INLINE_CODE_LIMIT = 2_000


def is_valid_reading() -> Column:
    """Return a predicate for chart or lab entries with a non-null timestamp and a finite value."""
    return F.expr("ts IS NOT NULL") & is_finite("value")


def flag_allow_listed(
    df: DataFrame, codes: DataFrame, inline_limit: int = INLINE_CODE_LIMIT
) -> DataFrame:
    """Add a boolean ``listed`` column indicating whether each row's ``code`` is in ``codes``.

    Allow-lists of up to ``inline_limit`` rows become an ``IN`` predicate that can be pushed down. Larger ones are joined.
    """
    code_rows = codes.select("code").take(inline_limit + 1)
    if len(code_rows) <= inline_limit:
        return df.withColumn(
            "listed",
            is_one_of("code", sorted({row.code for row in code_rows} - {None})),
        )
    allow_list = Lookup.store(codes.selectExpr("code", "true AS listed").distinct())
    return allow_list.join(df, ["code"], "left").select(
        *df.columns, F.expr("listed IS NOT NULL AS listed")
    )


def filter_by_allow_list(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Keep the rows whose ``code`` is on an allow-list."""
    return flag_allow_listed(df, codes).where("listed").drop("listed")


def filter_by_code_groups(df: DataFrame, groups: Sequence[CodeGroup]) -> DataFrame:
    """Keep the rows whose ``code`` belongs to any of ``groups``, without adding columns."""
    return df.where(in_any_group("code", groups))


def group_codes(df: DataFrame, groups: Sequence[CodeGroup]) -> DataFrame:
    """Add ``concept``, the first group that matches each row's ``code``, and drop unmatched rows."""
    return filter_by_code_groups(df, groups).withColumn(
        "concept", group_name("code", groups)
    )


def group_readings(entries: DataFrame, concepts: Sequence[CodeGroup]) -> DataFrame:
    """Map valid chart or lab entries to concepts, dropping invalid and unmatched entries."""
    return group_codes(entries.where(is_valid_reading()), concepts)


def group_records(records: Records, rules: StudyRules) -> Records:
    """Filter chart, lab and diagnosis records to the rows a study uses and add their ``concept``."""
    return Records(
        group_readings(records.chart, rules.chart_concepts),
        group_readings(records.labs, rules.lab_concepts),
        group_codes(records.diagnoses, rules.diagnosis_groups),
    )


def filter_pressure_readings(chart: DataFrame, rules: StudyRules) -> DataFrame:
    """Filter grouped chart readings to systolic pressures. The filter on codes enables predicate pushdown."""
    groups = [
        group for group in rules.chart_concepts if group.name == rules.pressure_concept
    ]
    return filter_by_code_groups(chart, groups).where(
        is_one_of("concept", [rules.pressure_concept])
    )
