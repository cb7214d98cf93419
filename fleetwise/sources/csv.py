"""CSV readers and writers for the maintenance exports.

Writers never gather the data into one file: Spark writes one part file per
task into the target folder, each with a header, and readers accept the
folder.  Typed reads use the declared schema and fail on any malformed row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import StructType

from fleetwise.schemas import RAW_SCHEMAS

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Stands in for a quoted empty field while parsing, so that an empty string
# ("") stays distinct from a missing value (an unquoted empty field).
_EMPTY_MARK = "\u0001"


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV with column types inferred from the text; empty
    fields are null."""
    return (spark.read.option("header", True).option("inferSchema", True).option("escape", '"')
            .option("timeZone", "UTC").csv(path))


def needs_whole_files(spark: SparkSession, path: str) -> bool:
    """Whether a CSV can't be cut at its line breaks, as some stand inside a field.

    The line in which such a field starts has an odd number of quotes.  Lines
    of blanks count too, as only the reader of whole files keeps them.  Most
    lines have no quote but a comma, so two plain searches settle them.
    """
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    open_field = line.contains('"') & (quotes % 2 == 1)
    blank = ~line.contains(",") & line.rlike(r"^\s+$")
    return not spark.read.text(path).where(open_field | blank).isEmpty()


def csv_scan_typed(spark: SparkSession, path: str, table: str | StructType, multi_line: bool | None = None) -> DataFrame:
    """Read a headed CSV into a declared schema, stopping on the first row
    with the wrong field count or a value that does not read as its type.

    Unquoted empty fields are null; a quoted empty field is an empty string.
    A quote inside a quoted field is doubled.  Many tasks share a large file
    unless a field holds a line break; a first pass over the lines finds out,
    which ``multi_line`` saves if the answer is known.
    """
    if multi_line is None:
        multi_line = needs_whole_files(spark, path)
    schema = RAW_SCHEMAS[table] if isinstance(table, str) else table
    df = (spark.read.schema(schema)
          .option("header", True)
          .option("enforceSchema", False)
          .option("mode", "FAILFAST")
          .option("multiLine", multi_line)
          .option("escape", '"')
          .option("nullValue", "")
          .option("emptyValue", _EMPTY_MARK)
          .option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False)
          .option("timestampFormat", TIMESTAMP_FORMAT)
          .option("timeZone", "UTC")
          .csv(path))
    return df.select(*[
        F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields])


def csv_sink(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder without an index column, replacing earlier
    output.  Nulls are empty fields, empty strings quoted, blanks kept."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
       .option("nullValue", "").option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("timestampFormat", TIMESTAMP_FORMAT).option("timeZone", "UTC")
       .csv(path))
