"""Decoding of raw messages into typed columns.

Decoding is permissive: a field whose JSON type differs from the schema's becomes NULL, unknown
fields are ignored, and a value that is NULL or not a JSON object yields a row whose decoded
columns are all NULL. One row comes out per message, so nothing is lost between the topic and
bronze. A payload is first checked to be one whole object; string fields are read as variants so that a number or an
object sent where text is expected is recognised and set to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from basketflow.functions.jsontext import STRICT, json_object
from basketflow.functions.timefmt import parse_utc_instant
from basketflow.schemas import CONTRACTS, MONEY, WIRE_SCHEMA


def json_value(value: str = "value") -> Column:
    """The message payload as UTF-8 text."""
    return F.col(value).cast("string")


# JSON value types as Spark's variant reports them.
_INTEGERS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _strict(schema: T.DataType) -> T.DataType:
    """The reading schema: string fields are read as variants so their JSON type can be checked.

    Integer fields are already strict in Spark's JSON reader (a string or a fraction gives NULL),
    and arrays of strings keep each element's JSON text.
    """
    if isinstance(schema, T.StructType):
        return T.StructType([T.StructField(f.name, _strict(f.dataType)) for f in schema.fields])
    if isinstance(schema, T.ArrayType) and isinstance(schema.elementType, T.StructType):
        return T.ArrayType(_strict(schema.elementType))
    if isinstance(schema, T.StringType):
        return T.VariantType()
    return schema


def text_of(v: Column) -> Column:
    """The text of a JSON string; NULL for any other JSON type."""
    return F.when(_kind(v) == "STRING", F.variant_get(v, "$", "string"))


def parsed(raw: DataFrame, schema: T.StructType, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Payloads, if they are whole objects, parsed with the strict reading schema, as column ``_e``."""
    return raw.select(*keep, F.from_json(json_object(json_value(value)), _strict(schema), STRICT).alias("_e"))


def decode(raw: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Placed-order messages → event columns (``event_time`` typed as a UTC instant).

    All fields come from one reading of the payload; a field is kept only if its JSON type is the one the wire
    schema expects. ``items`` keeps each element as its JSON text. ``keep`` carries record
    columns such as ``msg_offset`` through unchanged.
    """
    cols = []
    for field in WIRE_SCHEMA.fields:
        c = F.col("_e." + field.name)
        if isinstance(field.dataType, T.StringType):
            c = text_of(c)
        if field.name == "event_time":
            c = parse_utc_instant(c)
        cols.append(c.alias(field.name))
    return parsed(raw, WIRE_SCHEMA, value, keep).select(*keep, *cols)


def is_json_object(text: Column) -> Column:
    """True when the text is one valid JSON object (not an array, scalar or broken text)."""
    return json_object(text).isNotNull()


def event_time_text(raw: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """The event-time text as found and its parsed instant, for messages that are JSON objects."""
    schema = T.StructType([T.StructField("event_time", T.StringType())])
    objects = raw.filter(is_json_object(json_value(value)))
    return (parsed(objects, schema, value, keep)
            .select(*keep, text_of(F.col("_e.event_time")).alias("event_time_text"))
            .withColumn("event_time", parse_utc_instant(F.col("event_time_text"))))


def to_money(v: Column) -> Column:
    """A JSON number or numeric string → ``decimal(10,2)``, rounded half up; NULL otherwise.

    Values with more than 8 integer digits do not fit and give NULL.
    """
    numeric = _kind(v).isin(*_INTEGERS, "DOUBLE", "FLOAT") | _kind(v).startswith("DECIMAL")
    text = F.when(_kind(v) == "STRING", F.variant_get(v, "$", "string")).when(numeric, F.to_json(v))
    exact = text.try_cast(T.DecimalType(38, 10))
    return F.round(exact, 2).try_cast(MONEY)


MONEY_FIELDS = ("total_amount", "discount_amount", "price")


def conform(raw: DataFrame, contract: str, value: str = "value", keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Decode messages to a declared contract: ``placed``, ``processed`` or ``delivered``.

    Envelope times must be ISO-8601 text ending in 'Z' and are read as UTC; other text is NULL.
    Money fields and product prices become ``decimal(10,2)``; other fields must have the JSON
    type the contract declares.
    """
    schema = CONTRACTS[contract]

    def read(c: Column, field: T.StructField) -> Column:
        if field.name in MONEY_FIELDS:
            return to_money(c)
        if isinstance(field.dataType, T.StringType):
            return text_of(c)
        return c

    cols = []
    for field in schema.fields:
        c = F.col("_e." + field.name)
        if field.name in ("event_time", "ingestion_time"):
            c = parse_utc_instant(text_of(c), allow_space_form=False)
        elif field.name == "order_items":
            item_fields = field.dataType.elementType.fields
            c = F.transform(c, lambda p: F.struct(*[read(p[f.name], f).alias(f.name) for f in item_fields]))
        else:
            c = read(c, field)
        cols.append(c.alias(field.name))
    return parsed(raw, schema, value, keep).select(*keep, *cols)
