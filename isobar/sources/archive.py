"""Reading the CSV archive back as typed observation records.

The archive is the file sink's folder. It is read by folder, never by a glob
over part files: the folder read honours the sink's ``_spark_metadata`` log,
so files of failed or uncommitted batches are not picked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from isobar.schemas import OBSERVATION

# A placeholder for a quoted empty field, so "" reads back as the empty string and
# an unquoted empty field as null. It is a control character the writer never emits
# unquoted in the text fields.
EMPTY_MARK = "\u0002"

CSV_READ_OPTIONS = {
    "header": "false",
    "multiLine": "true",
    "escape": "\\",
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "emptyValue": EMPTY_MARK,
    "mode": "PERMISSIVE",
}


def restore_empty_strings(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            cols.append(F.when(F.col(f.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_archive(spark: SparkSession, path: str, keep: StructType | None = None) -> DataFrame:
    """Read a CSV archive folder with the observation schema (key columns first, if any)."""
    schema = StructType(list(keep.fields if keep else []) + list(OBSERVATION.fields))
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return restore_empty_strings(df)


def key_schema(*fields: StructField) -> StructType:
    return StructType(list(fields))
