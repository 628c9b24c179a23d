"""Typed reads of JSON values, kept inside Spark's JSON and variant expressions.

Messages and API bodies are parsed once with ``from_json`` into a struct whose
fields are ``variant``. A variant remembers the JSON type of each value, so the
strict rules of the observation record (an integer must be written without a
fraction, a double never comes from a string, ...) are plain column
expressions instead of Python code. ``from_json`` also accepts the bare
``NaN`` and ``Infinity`` tokens producers write for missing readings.

The JSON type of a value is read once per value (``schema_of_variant`` builds a
string) in its own projection; the typed reads then only compare that string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.schemas import RECORD_FIELDS

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
NUMBER_KINDS = ("integer", "decimal", "double")

_RECORD_VARIANTS = ", ".join(f"`{name}` variant" for name in RECORD_FIELDS)


def utf8_text(value: Column) -> Column:
    """Bytes decoded as UTF-8 text; null when the bytes are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.call_function("is_valid_utf8", text), text)


# JSON type by the leading word of a variant's schema ("DECIMAL(3,1)" -> DECIMAL).
_KIND_BY_SCHEMA = {"VOID": "null", "BIGINT": "integer", "DECIMAL": "decimal", "DOUBLE": "double",
                   "FLOAT": "double", "STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object",
                   "ARRAY": "array"}


def kind_of_schema(schema: Column) -> Column:
    """JSON type from ``schema_of_variant``: object, array, string, integer, decimal, double, boolean, null.

    The schema string is referenced once, so the schema is built once per value.
    """
    lookup = F.create_map(*[F.lit(x) for kv in _KIND_BY_SCHEMA.items() for x in kv])
    head = F.substring_index(F.substring_index(schema, "<", 1), "(", 1)
    return F.try_element_at(lookup, head)


def json_kind(v: Column) -> Column:
    """JSON type of a variant (null when the value is absent)."""
    return kind_of_schema(F.schema_of_variant(v))


def as_double(v: Column, kind: Column) -> Column:
    """A JSON number as a double (NaN and infinities included); any other type gives null."""
    return F.when(kind.isin(*NUMBER_KINDS), F.variant_get(v, "$", "double"))


def is_int32(v: Column, kind: Column) -> Column:
    """True for a JSON integer written without fraction or exponent that fits a 32-bit int."""
    return F.coalesce((kind == "integer") & F.variant_get(v, "$", "bigint").between(INT_MIN, INT_MAX),
                      F.lit(False))


def as_int32(v: Column, kind: Column) -> Column:
    """A JSON integer within int range; 3.0, 3000000000, booleans and strings give null."""
    return F.when(is_int32(v, kind), F.variant_get(v, "$", "bigint").cast("int"))


def as_text(v: Column, kind: Column) -> Column:
    """A JSON string as is, or the text of a JSON number; other types give null."""
    return F.when(kind.isin("string", *NUMBER_KINDS), F.variant_get(v, "$", "string"))


def is_text(kind: Column) -> Column:
    return kind.isin("string", *NUMBER_KINDS)


# A flat object without quotation marks of the other kind needs no second look:
# the parser that reads it also finds its faults.
_FLAT_OBJECT = r"\A[ \t\n\r]*\{[^{}']*\}[ \t\n\r]*\z"
_STRICT = {"allowSingleQuotes": "false"}


def is_one_value(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value.

    Spark's JSON readers stop after the first value. Inside an array the text must give one element,
    and inside an object the field behind it must still be readable.
    """
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT)) == 1
    closed = F.from_json(F.concat(F.lit('{"v":'), text, F.lit(',"z":1}')), "z int", _STRICT)["z"] == 1
    return F.coalesce(F.when(text.rlike(_FLAT_OBJECT), F.lit(True)).otherwise(alone & closed), F.lit(False))


def object_text(text: Column) -> Column:
    """The text when it can be a single JSON object, else null."""
    return F.when(text.rlike(r"\A[ \t\n\r]*\{") & is_one_value(text), text)


def document_kind(text: Column) -> Column:
    """JSON type of a whole document, null when it is not exactly one JSON value.

    An object that repeats a key is still an object, though it cannot become a variant.
    """
    kind = json_kind(F.from_json(text, "variant"))
    repeated = F.when(text.rlike(r"\A[ \t\n\r]*\{") & ~text.rlike(_FLAT_OBJECT), F.lit("object"))
    return F.when(is_one_value(text), F.coalesce(kind, repeated))


def record_variants(text: Column) -> Column:
    """Parse a JSON object into a struct of the five record fields, each a variant.

    Non-objects, malformed text and null give a struct of nulls.
    """
    return F.from_json(object_text(text), _RECORD_VARIANTS)


def parse_once(df: DataFrame, keep: list, parsed: Column) -> DataFrame:
    """``keep`` plus the fields of the struct ``parsed``, expanded through a generator.

    The generator is a barrier to predicate pushdown: a later filter on a parsed
    field would otherwise be rewritten in terms of ``from_json`` and pushed below
    this projection, parsing every document a second time.
    """
    return df.select(*keep, F.inline(F.array(parsed)))


def with_record_kinds(df: DataFrame, text: Column, keep: list) -> DataFrame:
    """Project ``keep``, each record field as a variant ``_v_<f>`` and its JSON type ``_k_<f>``.

    The whole parsed struct goes through the generator (no field is extracted from
    ``from_json`` directly), so the optimizer keeps one parse per document instead
    of splitting it into one parse per field. ``keep`` must not use the record's
    field names.
    """
    names = df.select(*keep).columns
    clash = set(names) & set(RECORD_FIELDS)
    if clash:
        raise ValueError(f"kept columns clash with record fields: {sorted(clash)}")
    parsed = parse_once(df, keep, record_variants(text))
    variants = parsed.select(*names, *[F.col(n).alias(f"_v_{n}") for n in RECORD_FIELDS])
    return variants.select(*names, *[F.col(f"_v_{n}") for n in RECORD_FIELDS],
                           *[kind_of_schema(F.schema_of_variant(F.col(f"_v_{n}"))).alias(f"_k_{n}")
                             for n in RECORD_FIELDS])


def typed_record_columns() -> list[Column]:
    """The five typed record columns from the output of ``with_record_kinds``."""
    v = {n: F.col(f"_v_{n}") for n in RECORD_FIELDS}
    k = {n: F.col(f"_k_{n}") for n in RECORD_FIELDS}
    return [
        as_double(v["timestamp"], k["timestamp"]).alias("timestamp"),
        as_double(v["temperature"], k["temperature"]).alias("temperature"),
        as_int32(v["weathercode"], k["weathercode"]).alias("weathercode"),
        as_int32(v["is_day"], k["is_day"]).alias("is_day"),
        as_text(v["raw_time"], k["raw_time"]).alias("raw_time"),
    ]


_RECORD_TYPED = "timestamp double, temperature double, weathercode int, is_day int, raw_time string"


def _non_finite(x: Column) -> Column:
    return F.isnan(x) | (F.abs(x) == float("inf"))


def parse_record_frame(df: DataFrame, text: Column, keep: list) -> DataFrame:
    """``keep`` columns plus the five typed observation fields parsed from JSON ``text``.

    The common path is one typed ``from_json``: for these field types it already
    applies the record's rules (integers reject fractions, exponents, overflow and
    booleans; doubles reject text). Only two readings are ambiguous there - a
    non-finite double (``from_json`` also accepts the strings "NaN" and "Infinity")
    and a raw_time that reads true/false or starts with { or [ (``from_json`` turns
    booleans, objects and arrays into their JSON text). For those rows alone the
    document is parsed again into variants to check the JSON type of the value.
    """
    names = df.select(*keep).columns
    clash = set(names) & (set(RECORD_FIELDS) | {"_text"})
    if clash:
        raise ValueError(f"kept columns clash with record fields: {sorted(clash)}")
    typed = parse_once(df.select(*keep, text.alias("_text")), [*names, "_text"],
                       F.from_json(object_text(F.col("_text")), _RECORD_TYPED))
    raw = F.col("raw_time")
    doubtful = (_non_finite(F.col("timestamp")) | _non_finite(F.col("temperature"))
                | raw.isin("true", "false") | raw.startswith("{") | raw.startswith("["))
    checked = typed.select(*names, *RECORD_FIELDS, F.when(doubtful, record_variants(F.col("_text"))).alias("_chk"))
    kinds = checked.select(*names, *RECORD_FIELDS, *[
        F.when(F.col("_chk").isNotNull(), json_kind(F.col("_chk")[n])).alias(f"_k_{n}")
        for n in ("timestamp", "temperature", "raw_time")])

    def keep_if(name: str, allowed: tuple[str, ...]) -> Column:
        kind = F.col(f"_k_{name}")
        return F.when(kind.isNotNull() & ~kind.isin(*allowed), F.lit(None)).otherwise(F.col(name)).alias(name)

    return kinds.select(*names, keep_if("timestamp", NUMBER_KINDS), keep_if("temperature", NUMBER_KINDS),
                        "weathercode", "is_day", keep_if("raw_time", ("string", *NUMBER_KINDS)))


def parse_record(text: Column) -> Column:
    """One JSON message text to a struct of the five typed fields, as a single expression.

    Convenient for small inputs; ``parse_record_frame`` reads each JSON type once
    and is the form the jobs use.
    """
    d = record_variants(text)
    fields = []
    for n, reader in (("timestamp", as_double), ("temperature", as_double), ("weathercode", as_int32),
                      ("is_day", as_int32), ("raw_time", as_text)):
        fields.append(reader(d[n], json_kind(d[n])).alias(n))
    return F.struct(*fields)


def top_level_keys(text: Column) -> Column:
    """Keys of a top-level JSON object in written order; null for anything else."""
    return F.map_keys(F.from_json(object_text(text), "map<string,string>"))


def is_json(text: Column) -> Column:
    """True when the text is exactly one JSON value (bare NaN and Infinity accepted)."""
    return document_kind(text).isNotNull()
