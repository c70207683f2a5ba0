"""Drawing records: NDJSON files, raw JSON lines, and the typed record schema.

Records are read by a declared schema, so unknown fields are ignored and nothing is
inferred. ``recognized`` is declared as text: a JSON boolean arrives as ``true`` or
``false`` and the text form in any case is accepted by the cleaning rules. A numeric
``key_id`` arrives as its digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sketchrank.functions.validation import (
    recognized_from_text,
    valid_countrycode,
    valid_key_id,
    valid_recognized,
    valid_word,
)

STROKES = T.ArrayType(T.ArrayType(T.ArrayType(T.IntegerType())))

# Raw drawing record as it appears in NDJSON, recognized still as text.
DRAWING_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key_id", T.StringType()),
        T.StructField("word", T.StringType()),
        T.StructField("countrycode", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("recognized", T.StringType()),
        T.StructField("drawing", STROKES),
    ]
)

#: Only what the JSON standard allows; lines that break it are kept in the column ``_corrupt``.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "_corrupt"}

RECORD_COLUMNS = [f.name for f in DRAWING_RECORD_SCHEMA.fields]


def read_drawings(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Scan NDJSON drawing files into raw records (recognized as text).

    With ``strict=True`` the scan fails on the first malformed line; otherwise a
    malformed line or value becomes null and the row drops at the first rule that needs it.
    """
    if strict:
        return spark.read.schema(DRAWING_RECORD_SCHEMA).option("mode", "FAILFAST").json(path)
    line = F.col("line")
    record = F.when(is_object(line), raw_record(line))
    return read_drawings_ndjson_lines(spark, path).where(~is_blank(line)).select(record.alias("_r")).select("_r.*")


def read_drawings_ndjson_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw NDJSON text, one ``line`` per row, for ingestion with quarantine."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def is_blank(line: Column) -> Column:
    return line.rlike(r"\A\s*\z")


def _parse(line: Column, fields: str) -> Column:
    return F.from_json(line, f"{fields}, _corrupt STRING", STRICT_JSON)


def is_object(line: Column) -> Column:
    """Whether the line is one JSON object and nothing else, by the JSON standard."""
    found = _parse(line, "key_id STRING")
    # The parser stops after the first object; as an array's first item, the line must be all of it.
    alone = F.json_array_length(F.concat(F.lit("["), line, F.lit(",0]"))) == 2
    return F.coalesce(found.isNotNull() & found["_corrupt"].isNull() & alone, F.lit(False))


def raw_record(line: Column) -> Column:
    """The record in a JSON line, each text field null unless its JSON value is a string.

    A key may also be an integer, and ``recognized`` a boolean; both arrive as text. Fields
    that are not part of a record are ignored, also where they repeat.
    """
    texts = _parse(line, "key_id VARIANT, word VARIANT, countrycode VARIANT, timestamp VARIANT, recognized VARIANT")
    key = _parse(line, "key_id STRING")["key_id"]
    # A wrongly typed drawing would void fields read in the same call.
    drawing = _parse(line, f"drawing {STROKES.simpleString()}")["drawing"]
    kind = lambda name: F.schema_of_variant(texts[name])
    text = lambda name, *kinds: F.when(kind(name).isin(*kinds), F.try_variant_get(texts[name], "$", "string"))
    values = {
        "key_id": F.when((kind("key_id") == "STRING") | key.rlike(r"\A-?[0-9]+\z"), key),
        "word": text("word", "STRING"),
        "countrycode": text("countrycode", "STRING"),
        "timestamp": text("timestamp", "STRING"),
        "recognized": text("recognized", "STRING", "BOOLEAN"),
        "drawing": drawing,
    }
    return F.struct(*(values[name].alias(name) for name in RECORD_COLUMNS))


def parse_drawing_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse JSON lines into typed records with a ``clean`` flag.

    One row per line that is a JSON object; blank lines and lines that are not a JSON
    object produce nothing here (see ``quarantined_lines``). Other columns of
    ``lines`` (for example an arrival order) are carried along.
    """
    line = F.col(line_col)
    rec = raw_record(line)
    extra = [c for c in lines.columns if c != line_col]
    parsed = (
        lines.where(~is_blank(line) & is_object(line))
        .select(*extra, rec.alias("_r"))
        .select(
            *extra,
            F.col("_r.key_id").alias("key_id"),
            F.col("_r.word").alias("word"),
            F.col("_r.countrycode").alias("countrycode"),
            F.col("_r.timestamp").alias("timestamp"),
            recognized_from_text("_r.recognized").alias("recognized"),
            F.col("_r.drawing").alias("drawing"),
            is_clean_raw("_r").alias("clean"),
        )
    )
    return parsed


def is_clean_raw(struct_col: str) -> Column:
    """Cleaning rules over a struct column holding raw record fields."""
    return (
        valid_word(F.col(f"{struct_col}.word"))
        & valid_countrycode(F.col(f"{struct_col}.countrycode"))
        & valid_key_id(F.col(f"{struct_col}.key_id"))
        & valid_recognized(F.col(f"{struct_col}.recognized"))
    )


def quarantined_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that are neither blank nor a JSON object, with their raw text."""
    line = F.col(line_col)
    return lines.where(~is_blank(line) & ~is_object(line))


__all__ = [
    "DRAWING_RECORD_SCHEMA", "RECORD_COLUMNS", "STROKES", "is_blank", "is_clean_raw", "is_object", "parse_drawing_lines",
    "quarantined_lines", "read_drawings", "read_drawings_ndjson_lines",
]
