"""Payload decoders that never throw.

Each decoder adds one struct column holding the decoded value(s) and, where
a payload can be rejected, a ``reason`` that is null exactly when the value
is usable.  Jobs split rows on the reason, so malformed input lands in a
reject table instead of failing the job or vanishing.

JSON is parsed once into a VARIANT, which keeps the JSON type of every field
(integer, fraction, string, null), so ``"12"`` and ``12.7`` are told apart
from ``12``.  The steps are separate projections: the optimizer keeps a
projection separate when merging it would repeat a costly expression, so the
parse runs once per row while every step stays in generated code.  Filter on
the result only above an aggregate that does not group by it (for example a
dedupe that keeps ``first`` of it) or on a persisted batch: the optimizer
pushes a filter through projections and grouping keys, where it would repeat
the parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_BLANKS = " \t\n\r"
NUMERIC_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
_T, _V = "__dec_text", "__dec_variant"
_END = "end-of-payload"


def utf8_text(value: Column) -> Column:
    """Bytes as UTF-8 text, null stays null."""
    return value.cast("string")


def _json_type(variant: Column, path: str) -> Column:
    """JSON type of a field: BIGINT, DOUBLE, DECIMAL(p,s), STRING, VOID (null), ...; null if absent."""
    return F.schema_of_variant(F.try_variant_get(variant, path, "variant"))


def _parsed(df: DataFrame, value: str) -> DataFrame:
    """Add the trimmed text and its JSON value.

    The parser stops after the first value and accepts whatever follows, so
    the text is parsed as the first of two array elements: anything after the
    value breaks the array or moves the second element.
    """
    d = df.withColumn(_T, F.btrim(utf8_text(F.col(value)), F.lit(JSON_BLANKS)))
    d = d.withColumn(_V, F.try_parse_json(F.concat(F.lit("["), F.col(_T), F.lit(f',"{_END}"]'))))
    alone = F.try_variant_get(F.col(_V), "$[1]", "string") == _END
    return d.withColumn(_V, F.when(alone, F.try_variant_get(F.col(_V), "$[0]", "variant")))


def _is_object() -> Column:
    return F.coalesce(F.startswith(F.schema_of_variant(F.col(_V)), F.lit("OBJECT")), F.lit(False))


def with_json_int(df: DataFrame, value: str, field: str, out: str) -> DataFrame:
    """Add ``out`` = struct(number int, reason string) decoding ``{"field": <32-bit integer>}``.

    The field name matches exactly, extra fields are allowed, and only JSON
    integers within the 32-bit signed range are accepted.
    """
    path = f"$.{field}"
    d = _parsed(df, value)
    d = d.withColumn("__dec_type", _json_type(F.col(_V), path)).withColumn(
        "__dec_n", F.try_variant_get(F.col(_V), path, "int")).withColumn("__dec_obj", _is_object())
    ftype, number = F.col("__dec_type"), F.col("__dec_n")
    reason = (
        F.when(F.col(value).isNull(), F.lit("null payload"))
        .when(F.col(_T) == "", F.lit("empty payload"))
        .when(F.col(_V).isNull(), F.lit("malformed json"))
        .when(~F.col("__dec_obj"), F.lit("not a json object"))
        .when(ftype.isNull(), F.lit(f"missing field {field}"))
        .when(ftype == "VOID", F.lit(f"{field} is null"))
        .when(ftype != "BIGINT", F.lit(f"{field} is not a json integer"))
        .when(number.isNull(), F.lit(f"{field} outside the 32-bit range"))
    )
    d = d.withColumn("__dec_reason", reason)
    result = F.struct(F.when(F.col("__dec_reason").isNull(), number).alias("number"),
                      F.col("__dec_reason").alias("reason"))
    return d.withColumn(out, result).drop(_T, _V, "__dec_type", "__dec_n", "__dec_obj", "__dec_reason")


def with_plain_int(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out`` = struct(value int, reason string) for a plain-text integer body.

    Valid: an optional '-' then ASCII digits only, within the 32-bit range.
    Leading zeros are allowed ('030' is 30); spaces, '+', fractions,
    exponents, non-ASCII digits and line breaks are not.
    """
    d = df.withColumn(_T, utf8_text(F.col(value)))
    d = d.withColumn("__dec_shaped", F.col(_T).rlike(r"\A-?[0-9]+\z"))
    d = d.withColumn("__dec_n", F.when(F.col("__dec_shaped"), F.col(_T).try_cast("int")))
    reason = (
        F.when(F.col(value).isNull(), F.lit("null body"))
        .when(F.col(_T) == "", F.lit("empty body"))
        .when(~F.col("__dec_shaped"), F.lit("not a plain integer"))
        .when(F.col("__dec_n").isNull(), F.lit("outside the 32-bit range"))
    )
    d = d.withColumn("__dec_reason", reason)
    result = F.struct(F.when(F.col("__dec_reason").isNull(), F.col("__dec_n")).alias("value"),
                      F.col("__dec_reason").alias("reason"))
    return d.withColumn(out, result).drop(_T, "__dec_shaped", "__dec_n", "__dec_reason")


def with_json_fields(df: DataFrame, value: str, out: str, strings: tuple[str, ...] = (),
                     numbers: tuple[str, ...] = ()) -> DataFrame:
    """Add ``out`` = struct of typed fields of a JSON object payload.

    A string field is kept only when it is a JSON string (as given); a number
    field only when it is a JSON number, as a double.  Anything else, and any
    payload that is not a JSON object, gives null.
    """
    d = _parsed(df, value).withColumn("__dec_obj", _is_object())
    fields = []
    for name in strings:
        path = f"$.{name}"
        ok = F.col("__dec_obj") & (_json_type(F.col(_V), path) == "STRING")
        fields.append(F.when(ok, F.try_variant_get(F.col(_V), path, "string")).alias(name))
    for name in numbers:
        path = f"$.{name}"
        ftype = _json_type(F.col(_V), path)
        ok = F.col("__dec_obj") & (ftype.isin(*NUMERIC_VARIANT_TYPES) | F.startswith(ftype, F.lit("DECIMAL")))
        fields.append(F.when(ok, F.try_variant_get(F.col(_V), path, "double")).alias(name))
    return d.withColumn(out, F.struct(*fields)).drop(_T, _V, "__dec_obj")
