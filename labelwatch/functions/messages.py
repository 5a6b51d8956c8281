"""Request messages: the UTF-8 JSON array ``[request_id, path]``.

Decoding uses Spark's VARIANT parser, so a malformed payload becomes a null rather
than a failed task, and the type of each array element can be inspected without a
Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Error bucket for a message that carries no usable path.
BAD_REQUEST = "bad_request"

# Quarantine reasons, in the order they are tested.
REASONS = ("empty", "invalid_utf8", "invalid_json", "not_array", "short_array", "bad_path")


def with_parsed(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_utf8`` (validity) and ``_parsed`` (VARIANT or null), computed once per row.

    The parse sits in its own projection so that the checks below reference it
    instead of re-parsing the text in every branch. Spark's parser stops after the
    first complete value, so the text is parsed as an array element and as an object
    member: only a single value without anything after it passes both. Repeated keys
    inside ignored elements are valid JSON and allowed.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(value_col).cast("string")
    parse = lambda before, after: F.call_function("try_parse_json", F.concat(F.lit(before), text, F.lit(after)))
    staged = messages.withColumn("_utf8", F.call_function("is_valid_utf8", text)).withColumn(
        "_element", F.when(F.col("_utf8"), parse("[", "]"))).withColumn(
        "_member", F.when(F.col("_element").isNotNull(), parse('{"m":', "}")))
    whole = F.col("_member").isNotNull()
    return staged.withColumn(
        "_parsed", F.when(whole, F.call_function("try_variant_get", F.col("_element"), F.lit("$[0]")))).drop("_element", "_member")


def message_fields(value: Column, valid_utf8: Column, parsed: Column) -> dict[str, Column]:
    """Expressions over a message value and its parse (see :func:`with_parsed`).

    Returns ``reason`` (null when usable), ``request_id`` and ``path``.
    """
    top_type = F.call_function("schema_of_variant", parsed)
    second = F.call_function("try_variant_get", parsed, F.lit("$[1]"))
    second_type = F.call_function("schema_of_variant", second)
    first = F.call_function("try_variant_get", parsed, F.lit("$[0]"))
    reason = (
        F.when(value.isNull() | (F.length(value) == 0), F.lit("empty"))
        .when(~valid_utf8, F.lit("invalid_utf8"))
        .when(parsed.isNull(), F.lit("invalid_json"))
        .when(~top_type.startswith("ARRAY"), F.lit("not_array"))
        .when(second.isNull(), F.lit("short_array"))
        .when(second_type != F.lit("STRING"), F.lit("bad_path"))
    )
    # A JSON integer that fits 64 bits parses to BIGINT; anything else (text,
    # fractions, huge numbers) leaves the id null.
    request_id = F.when(
        F.call_function("schema_of_variant", first) == F.lit("BIGINT"),
        F.call_function("try_variant_get", parsed, F.lit("$[0]"), F.lit("bigint")),
    )
    path = F.call_function("try_variant_get", parsed, F.lit("$[1]"), F.lit("string"))
    return {"reason": reason, "request_id": request_id, "path": path}


def _fields(messages: DataFrame, value_col: str, keep: tuple[str, ...]) -> DataFrame:
    columns = list(dict.fromkeys([*keep, value_col]))
    staged = with_parsed(messages.select(*columns), value_col)
    fields = message_fields(F.col(value_col), F.col("_utf8"), F.col("_parsed"))
    out = staged.select(*[F.col(c) for c in keep], fields["reason"].alias("_reason"),
                        fields["request_id"].alias("_id"), fields["path"].alias("_path"))
    usable = F.col("_reason").isNull()
    return out.select(*[F.col(c) for c in keep], "_reason",
                      F.when(usable, F.col("_id")).alias("request_id"),
                      F.when(usable, F.col("_path")).alias("path"))


def decode_requests(messages: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("msg_offset",),
                    with_reason: bool = False) -> DataFrame:
    """One row per message: ``keep`` columns, request_id, path and error.

    Unusable messages keep their row with ``error = 'bad_request'`` and null id and path;
    ``with_reason`` adds ``reason``, which says what was wrong (see :data:`REASONS`).
    """
    fields = _fields(messages, value_col, keep)
    return fields.select(*[F.col(c) for c in keep], "request_id", "path",
                         F.when(F.col("_reason").isNotNull(), F.lit(BAD_REQUEST)).alias("error"),
                         *([F.col("_reason").alias("reason")] if with_reason else []))


def quarantine_reasons(messages: DataFrame, value_col: str = "value",
                       keep: tuple[str, ...] = ("msg_offset", "msg_ts", "value")) -> DataFrame:
    """Rows of unusable messages with the first reason that applies."""
    fields = _fields(messages, value_col, keep)
    return fields.where(F.col("_reason").isNotNull()).select(*[F.col(c) for c in keep], F.col("_reason").alias("reason"))


def usable_requests(messages: DataFrame, keep: tuple[str, ...] = ("msg_offset", "msg_ts")) -> DataFrame:
    """Only the usable messages, with their request_id and path."""
    decoded = decode_requests(messages, keep=keep)
    return decoded.where(F.col("error").isNull()).drop("error")


def encode_request(request_id: Column, path: Column) -> Column:
    """UTF-8 JSON text of the array ``[request_id, path]``.

    Each element goes through VARIANT so the array can mix an integer and a string;
    the JSON writer escapes quotes, control characters and backslashes.
    """
    return F.to_json(F.array(request_id.cast("variant"), path.cast("variant")))
