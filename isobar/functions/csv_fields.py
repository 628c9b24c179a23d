"""Reading one archived CSV record held in a string column.

Values come from Spark's own CSV parser (``from_csv``) with the archive's
writer settings. The field layout (how many fields, which are quoted, which
are empty) is read from the record's shape: quoted sections are masked, then
the record is split on the remaining commas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from isobar.schemas import OBSERVATION

# A double-quoted field with backslash escapes, e.g. "a,b" or "a\"b".
_QUOTED = r'"(?:[^"\\]|\\.)*"'
_EMPTY_QUOTED = r'(?<=\A|,)\s*""\s*(?=,|\z)'

FROM_CSV_OPTIONS = {
    "escape": "\\",
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "mode": "PERMISSIVE",
}

_OBS_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in OBSERVATION.fields)
_TEXT_DDL = ", ".join(f"f{i} string" for i in range(1, 6))

# Shapes of quoted fields. An unquoted field cannot hold a line break, so no text equals them.
EMPTY_QUOTED, QUOTED = "\nE", "\nQ"


def field_shapes(line: Column) -> Column:
    """The record's fields as shape tokens: EMPTY_QUOTED, QUOTED, else the trimmed unquoted text."""
    masked = F.regexp_replace(F.regexp_replace(line, _EMPTY_QUOTED, EMPTY_QUOTED), _QUOTED, QUOTED)
    return F.transform(F.split(masked, ",", -1), lambda s: F.trim(s))


def parse_csv_record(line: Column) -> Column:
    """A struct of the five typed record fields; "" reads as the empty string, bad fields as null."""
    typed = F.from_csv(line, _OBS_DDL, FROM_CSV_OPTIONS)
    shapes = field_shapes(line)
    raw_time = F.when(F.get(shapes, 4) == EMPTY_QUOTED, F.lit("")).otherwise(typed["raw_time"])
    return F.struct(typed["timestamp"].alias("timestamp"), typed["temperature"].alias("temperature"),
                    typed["weathercode"].alias("weathercode"), typed["is_day"].alias("is_day"),
                    raw_time.alias("raw_time"))


def record_texts(line: Column) -> Column:
    """The first five fields as text (quotes removed, unquoted blanks trimmed)."""
    return F.from_csv(line, _TEXT_DDL, FROM_CSV_OPTIONS)
