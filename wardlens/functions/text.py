"""Strict parsing of text fields and CSV lines. Unparseable values return null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Casts alone are too permissive: they accept dates without a time, "NaN", "1d", etc.
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"

# Matches a comma followed by either a properly quoted field or everything up to the next comma.
CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def is_finite(column: str) -> Column:
    """Return whether a double is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.expr(f"abs({column}) < double('infinity')")


def parse_time(column: str) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp as ``TIMESTAMP_NTZ``."""
    return F.expr(
        f"IF({column} RLIKE r'{TIME_PATTERN}', try_cast({column} AS TIMESTAMP_NTZ), NULL)"
    )


def format_time(column: str) -> Column:
    """Format a ``TIMESTAMP_NTZ`` as ``yyyy-MM-dd HH:mm:ss``. ``date_format`` would shift times in the session's DST gap."""
    return F.expr(f"substring_index(CAST({column} AS STRING), '.', 1)")


def parse_number(column: str) -> Column:
    """Parse an ASCII decimal number as a double, allowing surrounding spaces. Values that overflow become infinite."""
    return F.expr(
        f"IF({column} RLIKE r'{NUMBER_PATTERN}', try_cast({column} AS DOUBLE), NULL)"
    )


def strip_carriage_return(column: str) -> Column:
    """Remove the single trailing carriage return left by a CRLF line ending."""
    return F.expr(
        f"IF(endswith({column}, char(13)), left({column}, length({column}) - 1), {column})"
    )


def _split_csv_line_sql(column: str) -> str:
    return f"regexp_extract_all(concat(',', {column}), r'{CSV_FIELD_PATTERN}', 1)"


def _unquote_csv_field_sql(column: str) -> str:
    inner = f"substring({column}, 2, length({column}) - 2)"
    return f"""IF({column} LIKE '"%"', replace({inner}, '""', '"'), {column})"""


def split_csv_line(column: str) -> Column:
    """Split a CSV line into fields, preserving quotes so that callers unquote only the fields they need."""
    return F.expr(_split_csv_line_sql(column))


def unquote_csv_field(column: str) -> Column:
    """Remove the enclosing quotes from a CSV field and unescape doubled quotes."""
    return F.expr(_unquote_csv_field_sql(column))


def parse_csv_header(column: str) -> Column:
    """Parse a CSV header line into an array of column names."""
    return F.expr(
        f"transform({_split_csv_line_sql(column)}, name -> {_unquote_csv_field_sql('name')})"
    )
