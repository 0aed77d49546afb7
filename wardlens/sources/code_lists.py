"""Allow-lists of item codes, one code per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.text import strip_carriage_return
from wardlens.sources.lines import is_parquet_table
from wardlens.sources.tables import CODE_LISTS


def parse_code_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``code`` and drop empty lines. Only the line ending is stripped."""
    return (
        lines.withColumn("code", strip_carriage_return("line"))
        .where("code != ''")
        .drop("line")
    )


def read_code_list(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """Read codes from a text file, or from the ``list_name`` list in a Parquet table. Codes are not deduplicated."""
    if is_parquet_table(spark, path, CODE_LISTS.schema):
        lines = (
            spark.read.schema(CODE_LISTS.schema)
            .parquet(path)
            .where(F.col("list_name") == list_name)
        )
    else:
        lines = spark.read.text(path, lineSep="\n").toDF("line")
    return parse_code_lines(lines).select("code")
