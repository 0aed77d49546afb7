"""Match item IDs and diagnosis codes against code groups."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.rules import PREFIX_LENGTH, CodeGroup


def quoted(text: str) -> str:
    """Quote ``text`` as a SQL string. Text with special characters is hex-encoded so parser settings cannot affect it."""
    return (
        f"'{text}'"
        if text.replace(" ", "").replace("_", "").isalnum()
        else f"string(X'{text.encode().hex()}')"
    )


def string_array_sql(values: Iterable[str]) -> str:
    """Format ``values`` as a SQL string array literal."""
    return f"CAST(array({', '.join(map(quoted, values))}) AS ARRAY<STRING>)"


def _in_list_sql(expression: str, codes: Iterable[str | int]) -> str:
    literals = ", ".join(
        quoted(code) if isinstance(code, str) else f"{code:d}L" for code in codes
    )
    return f"{expression} IN ({literals})" if literals else "false"


def _group_match_sql(column: str, groups: Sequence[CodeGroup]) -> str:
    exact_match = _in_list_sql(
        column, (code for group in groups for code in group.codes)
    )
    prefix_match = _in_list_sql(
        f"left({column}, {PREFIX_LENGTH})",
        (prefix for group in groups for prefix in group.prefixes),
    )
    return f"{exact_match} OR {prefix_match}"


def is_one_of(column: str, codes: Iterable[str | int]) -> Column:
    """Return whether the code is in ``codes``, or false for null. Supports predicate pushdown to the Parquet scan."""
    return F.expr(f"{column} IS NOT NULL AND {_in_list_sql(column, codes)}")


def in_any_group(column: str, groups: Sequence[CodeGroup]) -> Column:
    """Return whether the code matches any group, or null for a null code."""
    return F.expr(_group_match_sql(column, groups))


def group_name(column: str, groups: Sequence[CodeGroup]) -> Column:
    """Return the name of the first group that matches the code, or null if none matches."""
    if any(group.prefixes for group in groups):
        branches = " ".join(
            f"WHEN {_group_match_sql(column, [group])} THEN {quoted(group.name)}"
            for group in groups
        )
        return F.expr(f"CASE {branches} END")
    codes = string_array_sql(code for group in groups for code in group.codes)
    names = string_array_sql(group.name for group in groups for _ in group.codes)
    return F.expr(f"get({names}, int(array_position({codes}, {column})) - 1)")
