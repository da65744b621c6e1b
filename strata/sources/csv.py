"""CSV in and out with one set of quoting rules.

Files have a header row and are UTF-8.  Fields holding a comma, a quote or
a line break are quoted, with inner quotes doubled; NULL is an empty
unquoted field and an empty string is a quoted empty field.  Reading uses
the declared schema and fails on a malformed line instead of guessing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


READ_NULL_SENTINEL = "\u0000"


def export_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as a CSV folder, replacing it.  Arrays and structs must be
    rendered as text first (CSV has no nested values)."""
    writer = df.write.mode("overwrite")
    for key, value in CSV_OPTIONS.items():
        if key not in ("multiLine",):
            writer = writer.option(key, value)
    writer.csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder with ``schema``; a line with a wrong field count or an
    unparsable value stops the job (FAILFAST)."""
    reader = spark.read.schema(schema).option("mode", "FAILFAST").option("enforceSchema", "false")
    for key, value in CSV_OPTIONS.items():
        if key not in ("emptyValue", "nullValue"):
            reader = reader.option(key, value)
    # The parser turns an unquoted empty field into ``nullValue`` and a quoted
    # empty field into ``emptyValue``; a NUL sentinel keeps the two apart.
    return reader.option("nullValue", READ_NULL_SENTINEL).option("emptyValue", "").csv(folder)


def load_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Load delivered CSV files with the declared column names and types."""
    return read_csv(spark, folder, schema)
