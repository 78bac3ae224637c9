"""JSON parsing of document lines and JSON serialisation of documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackweave.functions.text import strip_ws
from trackweave.schemas import TRACK_SCHEMA

def is_blank_line(line: Column) -> Column:
    return strip_ws(line) == F.lit("")


def is_document_line(line: Column) -> Column:
    """Exactly one JSON object or one JSON array, with nothing after it."""
    one_value = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    return F.coalesce(one_value & F.trim(line).rlike(r"^\s*[{\[]"), F.lit(False))


def line_documents(line: Column) -> Column:
    """The JSON text of the object on a line, or of each element of its array."""
    return F.when(F.trim(line).rlike(r"^\s*\["), F.from_json(line, "array<string>")).otherwise(F.array(line))


def strictly(value: Column, kind: T.DataType) -> Column:
    """A parsed value as ``kind``, with null for each text field that held no text.

    ``value`` was read with the type ``loosely`` gives, in which texts, and what
    an array holds, still know their own type: plain text fields would take a
    number or an object as its text."""
    if isinstance(kind, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    if isinstance(kind, T.ArrayType):
        item = kind.elementType
        if isinstance(item, T.StringType):
            # One look at the whole array settles nearly all of them.
            return F.when(F.schema_of_variant(value) == "ARRAY<STRING>", value.cast(kind)).otherwise(
                F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda v: strictly(v, item)))
        parts = loosely(item).simpleString()
        # In two steps, so that every item is read once however many fields it has.
        return F.transform(F.transform(value, lambda v: F.try_variant_get(v, "$", parts)),
                           lambda v: strictly(v, item))
    if isinstance(kind, T.StructType):
        fields = [strictly(value[f.name], f.dataType).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def loosely(kind: T.DataType) -> T.DataType:
    """The type with which to read JSON for ``strictly``."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, loosely(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType) and not isinstance(kind.elementType, T.StringType):
        return T.ArrayType(T.VariantType())
    return kind if isinstance(kind, T.NumericType) else T.VariantType()


def parse_documents(documents: Column, schema: T.StructType = TRACK_SCHEMA) -> Column:
    """The fields of each JSON object of an array; a value of the wrong type is null alone."""
    parts = loosely(schema)
    return F.transform(F.transform(documents, lambda d: F.from_json(d, parts)), lambda v: strictly(v, schema))


def line_records(line: Column, schema: T.StructType = TRACK_SCHEMA) -> Column:
    """The records one JSON Lines line yields, as an array of ``schema``.

    Mirrors a line-delimited JSON reader in permissive mode: a blank line
    gives none, an object gives one, an array gives one per element, and any
    other line (``{broken``, ``null``, a bare string) gives one all-null
    record, as does an array's element that is no object. A field of the wrong
    type, or an integer out of range, is null while the rest survives.
    """
    null_record = F.lit(None).cast(schema)
    return (
        F.when(is_blank_line(line), F.array().cast(T.ArrayType(schema)))
        .when(is_document_line(line), parse_documents(line_documents(line), schema))
        .otherwise(F.array(null_record))
    )


def is_corrupt_line(line: Column) -> Column:
    """Not blank and neither one JSON object nor one JSON array."""
    return ~is_blank_line(line) & ~is_document_line(line)


def to_json_keep_nulls(c: Column) -> Column:
    """Serialise a struct to one line of JSON, writing null fields as null
    (never dropping them) and leaving non-ASCII text unescaped."""
    return F.to_json(c, {"ignoreNullFields": "false"})
