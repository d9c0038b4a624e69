"""Headered CSV that keeps commas, quotes, line breaks and blanks inside values.

Spark's CSV writer trims leading and trailing blanks by default and its reader
splits records at line breaks; both are switched off here.  Each file is read
whole (multi-line records), which makes a file one input split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.options(**CSV_OPTIONS).mode(mode).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read headered CSV under a declared schema; a missing path is an error."""
    return (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
            .option("mode", "FAILFAST").schema(schema).csv(path))
