"""Poll response envelopes: verdicts per file and one row per element of ``data``.

A response is ``{"success": true, "data": [reading, ...]}``. Bodies are parsed once
into Spark variants, which keep what ``from_json`` loses: a missing key is told
apart from a JSON null, and one malformed element does not null the whole array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions.text import is_blank

ENVELOPE_REASONS = ("empty", "not_json", "not_object", "not_success", "no_data", "data_not_list")
READING_FIELDS = ("site_id", "site_name", "lat", "lon", "parameter", "readable_unit", "observed_at", "value")


def _kind(variant: Column) -> Column:
    """Upper-case type name of a variant: OBJECT<...>, ARRAY<...>, STRING, VOID, ..."""
    return F.schema_of_variant(variant)


def _field(variant: Column, key: str) -> Column:
    """The variant at a top-level key; SQL NULL when absent, a variant null for JSON null."""
    return F.try_variant_get(variant, f"$.{key}", "variant")


def _falsy(value: Column) -> Column:
    """JSON truthiness of a present value: false, null, 0, "", [] and {} are falsy."""
    text = F.to_json(value)
    return text.isin("false", "null", '""', "[]", "{}") | (text.try_cast("double") == 0)


def check_envelopes(envelopes: DataFrame) -> DataFrame:
    """Add ``doc`` (parsed body), ``ok`` and ``reason`` (first failing check) to envelopes."""
    envelopes.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = F.col("body")
    # The parser ignores text after the document. As the value of a key and as the only element of a
    # list such text is an error, unless it closes the bracket itself, and no text closes both kinds.
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    keyed = F.try_parse_json(F.concat(F.lit('{"d":'), body, F.lit("}")))
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull() & keyed.isNotNull()
    doc = F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))
    success = _field(F.col("doc"), "success")
    data = _field(F.col("doc"), "data")
    reason = (
        F.when(is_blank(body), F.lit("empty"))
        .when(F.col("doc").isNull(), F.lit("not_json"))
        .when(~_kind(F.col("doc")).startswith("OBJECT"), F.lit("not_object"))
        .when(success.isNull() | _falsy(success), F.lit("not_success"))
        .when(data.isNull(), F.lit("no_data"))
        .when(~_kind(data).startswith("ARRAY"), F.lit("data_not_list"))
    )
    return envelopes.withColumn("doc", doc).withColumn("reason", reason).withColumn(
        "ok", F.col("reason").isNull()
    )


_FIELDS_SCHEMA = "struct<" + ",".join(f"{name}:string" for name in READING_FIELDS) + ">"


#: What precedes a number outside of strings, and the number: quoted, it keeps its literal text.
_NUMBERS = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def explode_envelopes(checked: DataFrame) -> DataFrame:
    """One row per element of ``data`` of accepted envelopes, with its 0-based position.

    Field columns hold each key's value as text: string content unchanged, numbers as
    their JSON number text, true/false as words, NULL when absent or JSON null.
    ``has_value``/``has_unit`` tell whether those keys are present at all (the parsed
    variant keeps that distinction; the text comes from a string-typed JSON read).
    """
    variants = F.try_variant_get(F.col("doc"), "$.data", "array<variant>")
    texts = F.from_json(F.regexp_replace("body", _NUMBERS, '$1"$2"'), "struct<data:array<string>>").getField("data")
    # Rejected files explode to no rows; a filter here would parse every body twice.
    pairs = F.when(F.col("ok"), F.zip_with(variants, texts, lambda v, t: F.struct(v.alias("v"), t.alias("t"))))
    elements = checked.select(
        "envelope_id", "poll_id", "requested", "landed_at",
        F.posexplode(pairs).alias("pos", "element"),
    )
    element = F.col("element.v")
    is_object = _kind(element).startswith("OBJECT")
    fields = F.from_json(F.col("element.t"), _FIELDS_SCHEMA)
    return elements.select(
        "envelope_id", "poll_id", "requested", "landed_at",
        F.col("pos").cast("int").alias("pos"),
        is_object.alias("is_object"),
        *[F.when(is_object, fields.getField(name)).alias(name) for name in READING_FIELDS],
        (is_object & _field(element, "value").isNotNull()).alias("has_value"),
        (is_object & _field(element, "readable_unit").isNotNull()).alias("has_unit"),
    )
