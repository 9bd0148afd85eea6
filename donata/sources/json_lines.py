"""Strict parsing of landed JSON Lines.

Landed objects are JSON Lines files; the landing log keeps one row per line
with its location (``bucket``, ``object_key``, ``line_no``), the object's
arrival time and the raw text. A line is classified as

* ``blank``    - only white space; skipped everywhere;
* ``not_json`` - not exactly one JSON object under RFC 8259 (cut-off lines,
  single quotes, trailing text, bare values, arrays, NaN);
* ``bad_type`` - a JSON object in which a known key has the wrong JSON type:
  ``id`` must be an integer, ``amount`` a number, the five text fields strings
  (JSON null, or a missing key, is always allowed and means NULL);
* ``valid``    - anything else. Extra keys are ignored.

Parsing uses Spark's variant type (``try_parse_json``), so the row path stays
in the JVM. The variant parser is strict about the grammar but stops after the
first complete value, so the line is wrapped as the first element of an array
followed by a marker element: trailing text after the object either breaks the
array or displaces the marker, and the line is rejected. A line could only
pass with trailing text by closing the array itself with the marker's exact
text; a line that contains that text is checked again with a second marker,
and no line can close the array with both. The variant parser also rejects
objects that repeat a key, which the grammar allows: those lines are read with
``from_json`` instead, and the last value of a key counts. JSON types are read
with ``schema_of_variant`` on each known key: integers report ``BIGINT``
(integers beyond 64 bits report ``DECIMAL`` and are rejected, as they do not
fit the ``id`` column), numbers with a fraction or exponent ``DECIMAL`` or
``DOUBLE``, strings ``STRING`` and JSON null ``VOID``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from donata.functions.once import evaluate_once
from donata.functions.text import trimmed

# The seven record fields and the Spark type each is loaded as.
RECORD_FIELDS: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("charityName", "string"),
    ("charityCategory", "string"),
    ("dateCompleted", "string"),
    ("amount", "double"),
    ("donorFirstName", "string"),
    ("donorLastName", "string"),
]

# Markers appended after the line inside the wrapping array (the second is used
# only for lines whose text contains the first).
_END_MARKER = "donata:end-of-line"
_SECOND_MARKER = "donata:line-end-check"

# JSON white space (RFC 8259): space, tab, line feed, carriage return.
_JSON_WS = " \t\n\r"

# What comes before the bucket (or the first folder) in an address.
_SCHEME = r"^(?:[A-Za-z][\w.+-]*:)?/+"

# A blank line holds nothing but white space (any Unicode white space).
_BLANK_PATTERN = r"(?U)^\s*$"


def _type_ok(json_type: Column, spark_type: str) -> Column:
    """Whether a value whose ``schema_of_variant`` is ``json_type`` fits the field."""
    missing = json_type.isNull() | (json_type == "VOID")
    if spark_type == "bigint":
        return missing | (json_type == "BIGINT")
    if spark_type == "double":
        return (
            missing
            | json_type.isin("BIGINT", "DOUBLE", "FLOAT")
            | json_type.startswith("DECIMAL")
        )
    return missing | (json_type == "STRING")


def _wrap(line: Column, marker: str) -> Column:
    """The line as the first element of a JSON array closed by ``marker``."""
    return F.try_parse_json(F.concat(F.lit("["), line, F.lit(f'\n,"{marker}"]')))


def _closes_with(wrapped: Column, marker: str) -> Column:
    """Whether the wrapped array parsed as exactly [value, marker]."""
    return (
        wrapped.isNotNull()
        & (F.try_variant_get(wrapped, "$[1]", "string") == marker)
        & F.variant_get(wrapped, "$[2]", "variant").isNull()
    )


def _known_fields(line: Column, single_quotes: bool = False) -> Column:
    """The record fields of a JSON object as a variant, the last value of each key; NULL unless the line is one object.

    This reads what the variant parser rejects: objects that repeat a key and, if asked
    for, texts in single quotes. A field whose value repeats a key itself is read as an
    object without content, which is no valid value for any field.
    """
    off = ["allowNonNumericNumbers", "allowComments", "allowUnquotedFieldNames"]
    options = {"allowSingleQuotes": str(single_quotes).lower(), **dict.fromkeys(off, "false")}

    def read(kind: str, marker: str) -> Column:
        fields = "".join(f"{name}: {kind}, " for name, _ in RECORD_FIELDS)
        wrapped = F.concat(F.lit("["), line, F.lit(f'\n,{{"{marker}": true}}]'))
        return F.from_json(wrapped, f"array<struct<{fields}`{marker}`: boolean>>", options)

    def ends_with(values: Column, marker: str) -> Column:
        return F.coalesce((F.size(values) == 2) & values[1][marker], F.lit(False))

    def fields(both: Column) -> Column:
        values, texts = both["values"], both["texts"]
        closed = ends_with(texts, _END_MARKER)
        closed &= ~line.contains(_END_MARKER) | ends_with(read("string", _SECOND_MARKER), _SECOND_MARKER)
        known = [F.coalesce(values[0][n], F.when(texts[0][n].isNotNull(), F.parse_json(F.lit("{}")))).alias(n) for n, _ in RECORD_FIELDS]
        return F.when(closed, F.to_variant_object(F.struct(*known)))

    both = F.struct(read("variant", _END_MARKER).alias("values"), read("string", _END_MARKER).alias("texts"))
    return F.transform(F.array(both), fields)[0]  # reads the line once, however often its fields are used


def parse_landed_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Classify each line and extract the record fields.

    Adds ``status`` (blank, not_json, bad_type, valid) and the seven fields
    typed as in ``RECORD_FIELDS`` (NULL where missing, JSON null or wrongly
    typed; all NULL unless the line is a JSON object). Three stages, each
    evaluated once per line: parse, isolate the object, read the key types.
    """
    line = F.col(line_col)
    parsed = evaluate_once(lines, __wrapped=_wrap(line, _END_MARKER))
    wrapped = F.col("__wrapped")
    is_object = F.ltrim(line, F.lit(_JSON_WS)).startswith("{")
    one_object = (
        is_object
        & _closes_with(wrapped, _END_MARKER)
        & (~line.contains(_END_MARKER) | _closes_with(_wrap(line, _SECOND_MARKER), _SECOND_MARKER))
    )
    isolated = evaluate_once(
        parsed,
        __blank=line.rlike(_BLANK_PATTERN),
        __obj=F.when(one_object, F.variant_get(wrapped, "$[0]", "variant")).when(
            is_object & wrapped.isNull(), _known_fields(line)
        ),
    )
    obj = F.col("__obj")
    typed = evaluate_once(
        isolated.drop("__wrapped"),
        **{
            f"__t_{name}": F.schema_of_variant(F.variant_get(obj, f"$.{name}", "variant"))
            for name, _ in RECORD_FIELDS
        },
    )
    ok = {name: _type_ok(F.col(f"__t_{name}"), t) for name, t in RECORD_FIELDS}
    all_ok = ok[RECORD_FIELDS[0][0]]
    for name, _ in RECORD_FIELDS[1:]:
        all_ok = all_ok & ok[name]
    values = {
        name: F.when(ok[name], F.try_variant_get(obj, f"$.{name}", t))
        for name, t in RECORD_FIELDS
    }
    status = (
        F.when(F.col("__blank"), "blank")
        .when(obj.isNull(), "not_json")
        .when(~all_ok, "bad_type")
        .otherwise("valid")
    )
    return typed.withColumns({**values, "status": status}).drop(
        "__blank", "__obj", *[f"__t_{name}" for name, _ in RECORD_FIELDS]
    )


def key_types(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per line, top-level ``key`` and ``json_type`` of its value, for every line that is one JSON object.

    No schema is assumed. Types are string, integer (written without fraction or
    exponent), number, boolean, null, object and array. If a line repeats a key, each
    type that it has there gives one row. Lines with an object inside that repeats a key
    itself are typed by their values' text, where a text like "5" reads as its content.
    """
    line = F.col(line_col)

    def read(kind: str, marker: str = _END_MARKER) -> Column:
        off = ["allowSingleQuotes", "allowNonNumericNumbers", "allowComments", "allowUnquotedFieldNames"]
        wrapped = F.concat(F.lit("["), line, F.lit(f'\n,{{"{marker}": true}}]'))
        objects = F.from_json(wrapped, f"array<map<string,{kind}>>", dict.fromkeys(off, "false"))
        return F.when((F.size(objects) == 2) & F.map_contains_key(objects[1], marker), objects[0])

    def by_text(text: Column) -> Column:
        return (
            F.when(text.isNull(), "null")
            .when(text.startswith("{"), "object")
            .when(text.startswith("["), "array")
            .when(text.isin("true", "false"), "boolean")
            .when(text.rlike(_INTEGER_TEXT), "integer")
            .when(text.rlike(_NUMBER_TEXT), "number")
            .otherwise("string")
        )

    def by_value(entry: Column) -> Column:
        found = F.schema_of_variant(entry["value"])
        # Whole numbers are BIGINT up to 18 digits; for longer ones and exponents the text decides.
        long = found.rlike(r"^DECIMAL\((?:19|[23]\d),0\)$") | (found == "DOUBLE")
        return (
            F.when(found == "BIGINT", "integer")
            .when(long, by_text(read("string")[entry["key"]]))
            .when(found.startswith("DECIMAL"), "number")
            .when(found == "VOID", "null")
            .when(found.startswith("OBJECT"), "object")
            .when(found.startswith("ARRAY"), "array")
            .otherwise(F.lower(found))
        )

    def typed(entries: Column, kind) -> Column:
        return F.array_distinct(F.transform(entries, lambda e: F.struct(e["key"].alias("key"), kind(e).alias("json_type"))))

    kept = [c for c in lines.columns if c != line_col]
    whole = ~line.contains(_END_MARKER) | read("string", _SECOND_MARKER).isNotNull()
    objects = evaluate_once(lines, __values=F.when(F.ltrim(line, F.lit(_JSON_WS)).startswith("{") & whole, F.map_entries(read("variant"))))
    texts = F.when(F.ltrim(line, F.lit(_JSON_WS)).startswith("{") & whole, F.map_entries(read("string")))
    types = F.coalesce(typed(F.col("__values"), by_value), typed(texts, lambda e: by_text(e["value"])))
    return objects.select(*kept, F.inline(types))


# How JSON writes a whole number, and any number.
_INTEGER_TEXT = r"^-?(?:0|[1-9][0-9]*)$"
_NUMBER_TEXT = r"^-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?$"


def repaired_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The records of invalid lines whose faults can be mended without guessing.

    Mended are single quotes in place of double quotes, and an ``id`` or ``amount`` given
    as text that is a JSON number once trimmed. A line is returned, with the columns of
    ``lines`` and the seven fields, if it is valid after that. Valid and blank lines are
    left out, as are lines with any other fault.
    """
    line = F.col(line_col)
    broken = parse_landed_lines(lines, line_col).where(F.col("status").isin("not_json", "bad_type")).select(*lines.columns)
    opened = evaluate_once(broken, __obj=F.when(F.ltrim(line, F.lit(_JSON_WS)).startswith("{"), _known_fields(line, single_quotes=True)))
    names = [name for name, _ in RECORD_FIELDS]
    raw = {f"__t_{n}": F.schema_of_variant(F.variant_get("__obj", f"$.{n}", "variant")) for n in names}
    typed = evaluate_once(opened.where("__obj is not null"), **raw)
    good, values = F.lit(True), {}
    for name, kind in RECORD_FIELDS:
        value = F.try_variant_get("__obj", f"$.{name}", kind)
        ok = _type_ok(F.col(f"__t_{name}"), kind)
        if kind != "string":
            text = trimmed(F.try_variant_get("__obj", f"$.{name}", "string"))
            number = F.when(text.rlike(_INTEGER_TEXT if kind == "bigint" else _NUMBER_TEXT), text.try_cast(kind))
            is_text = F.col(f"__t_{name}") == "STRING"
            value, ok = F.when(is_text, number).otherwise(value), ok | (is_text & number.isNotNull())
        good, values[name] = good & ok, value
    return typed.where(good).select(*lines.columns, *[v.alias(n) for n, v in values.items()])


def landed_records(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid records of the landing log: location columns plus the seven fields.

    ``keep`` names the landing columns carried along (default: the location
    and the arrival time).
    """
    keep = keep if keep is not None else ["bucket", "object_key", "line_no", "arrived_at"]
    parsed = parse_landed_lines(lines)
    return parsed.where(F.col("status") == "valid").select(
        *keep, *[name for name, _ in RECORD_FIELDS]
    )


def valid_records(lines: DataFrame) -> DataFrame:
    """The seven record fields of every valid line (no location columns)."""
    return landed_records(lines, keep=[])


def read_json_declared(lines: DataFrame) -> DataFrame:
    """Read lines with the declared seven-field schema and a corrupt-record column.

    One row per non-blank line. A valid line gives its values and a NULL
    ``_corrupt_record``. A line that is not one JSON object gives seven NULLs
    and its text in ``_corrupt_record``. An object with wrongly typed fields
    keeps its other fields, gives NULL for those, and sets ``_corrupt_record``.
    Text values are kept exactly as given.
    """
    parsed = parse_landed_lines(lines)
    corrupt = F.when(F.col("status") != "valid", F.col("line"))
    return parsed.where(F.col("status") != "blank").select(
        "bucket",
        "object_key",
        "line_no",
        *[name for name, _ in RECORD_FIELDS],
        corrupt.alias("_corrupt_record"),
    )


def read_json_files(
    spark: SparkSession,
    paths: str | list[str],
    schema: T.StructType | None = None,
    strict: bool = True,
) -> DataFrame:
    """Read JSON Lines files with Spark's reader; malformed lines keep their text.

    Without ``schema`` the reader infers one from every line (one extra pass),
    as a default ``spark.read.json`` does; pass a declared schema to skip
    inference. Malformed lines keep their text in ``_corrupt_record``.
    ``strict`` holds the reader to the JSON grammar (no single quotes, NaN,
    comments, unquoted names or leading zeros); ``strict=False`` keeps Spark's
    lenient defaults, for reading exactly as a plain ``spark.read.json`` would.
    """
    reader = spark.read.options(mode="PERMISSIVE", columnNameOfCorruptRecord="_corrupt_record")
    if strict:
        reader = reader.options(
            allowSingleQuotes=False,
            allowNonNumericNumbers=False,
            allowComments=False,
            allowUnquotedFieldNames=False,
            allowNumericLeadingZero=False,
            allowBackslashEscapingAnyCharacter=False,
        )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths)


def object_uris(bucket: str, keys: list[str], scheme: str = "s3a") -> list[str]:
    """Hadoop URIs of objects ``keys`` in ``bucket`` (``s3a://bucket/key``, ...)."""
    root = bucket.rstrip("/") if scheme == "file" else bucket.strip("/")
    return [f"{scheme}://{root}/{key.lstrip('/')}" for key in keys]


def read_json_objects(
    spark: SparkSession,
    bucket: str,
    keys: list[str],
    scheme: str = "s3a",
    schema: T.StructType | None = None,
    strict: bool = True,
) -> DataFrame:
    """Read JSON Lines objects from object storage by bucket and object key.

    Any Hadoop file system works (``s3a``, ``gs``, ``abfss``, ``hdfs``, ``file``);
    credentials come from the cluster's Hadoop configuration. Keys may hold
    glob patterns. Reads as :func:`read_json_files` does.
    """
    return read_json_files(spark, object_uris(bucket, keys, scheme), schema, strict)


def read_landed_objects(spark: SparkSession, addresses: str | list[str], root: str = "") -> DataFrame:
    """Read JSON Lines objects by address and keep the bucket and object key that each record came from.

    An address is the URI of one object or of any folder above, as in
    ``s3a://bucket/donations/2025-01/``. The bucket is the URI's authority and the object
    key its path. For objects that were copied to another file system, ``root`` is the
    URI of the folder that holds one folder per bucket.

    One row per line that isn't blank, with the seven record fields typed and
    ``_corrupt_record``, as :func:`read_json_declared` gives them.
    """
    found = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(addresses)
    # Spark gives each file's address percent-encoded; a plus sign stands for itself there.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    above = re.sub(_SCHEME, "", root).rstrip("/")
    below = F.ltrim(F.substring(F.regexp_replace(path, _SCHEME, ""), len(above) + 1, 1 << 30), F.lit("/"))
    lines = found.select(
        F.substring_index(below, "/", 1).alias("bucket"),
        F.regexp_replace(below, "^[^/]*/", "").alias("object_key"),
        F.lit(None).cast("long").alias("line_no"),
        F.col("value").alias("line"),
    )
    return read_json_declared(lines).drop("line_no")
