"""Decoding of a topic record's JSON payload into typed event fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ratingflow.schemas import PAYLOAD_SCHEMA

# JSON's insignificant white space.
_JSON_SPACE = " \t\n\r"
_STRICT = {"allowSingleQuotes": "false"}


def one_object(text: Column, schema: StructType, **options: str) -> Column:
    """Read text as the only element of a JSON array: null, or not of size 1, unless
    it is exactly one JSON object, so nothing may follow the object."""
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(schema), {**_STRICT, **options})


PAYLOAD_FIELDS = ["user_id", "item_id", "rating", "payload_time"]


def is_json_object_text(text: Column) -> Column:
    """True when ``text`` (a cast of payload bytes) is valid UTF-8 holding one JSON
    object, with white space allowed around it; a leading byte-order mark fails."""
    body = F.btrim(text, F.lit(_JSON_SPACE))
    return text.isNotNull() & F.is_valid_utf8(text) & body.startswith("{") & body.endswith("}")


def _rating_rule(rating: Column, text: Column) -> Column:
    # Quoted text reads as a number only if it is "NaN"; the parser also takes a quoted "Infinity".
    quoted = text.rlike(r'(?i)(?<!\\)"rating"\s*:\s*"[+-]?inf(inity)?"')
    endless = F.abs(rating) == F.lit(float("inf"))
    return F.when(~(endless & quoted), rating.cast("float"))


def decode_payload_columns(df: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Decode the payload bytes in column ``value`` into ``user_id int, item_id int,
    rating float, payload_time string``, keeping the columns ``keep``.

    The bytes must be valid UTF-8 holding exactly one JSON object, white space
    around it allowed; anything else (null, empty, truncated, an array, a
    leading byte-order mark) gives four nulls. Field names match exactly.
    Ids must be JSON integers within 32 bits. The rating is any JSON number
    or the bare tokens NaN, Infinity and -Infinity; the quoted text "NaN"
    also reads as NaN, while other text gives null. ``payload_time`` is the
    ``timestamp`` field's text (a number gives its digits). A field of the
    wrong type nulls only that field.

    Each payload is parsed once: the parse sits inside a generator, which the
    optimizer does not split into one parse per field or copy into filters.
    """
    keep = list(keep or [])
    text = F.col(value).cast("string")
    staged = df.select(*keep, text.alias("_text"), is_json_object_text(text).alias("_ok"))
    read = F.inline(F.array(F.struct(one_object(F.col("_text"), PAYLOAD_SCHEMA).alias("_all"))))
    parsed = staged.select(*keep, "_text", "_ok", read)
    ok, event = F.col("_ok") & (F.size("_all") == 1), F.col("_all")[0]
    return parsed.select(
        *keep,
        F.when(ok, event["user_id"]).alias("user_id"),
        F.when(ok, event["item_id"]).alias("item_id"),
        F.when(ok & event["rating"].isNotNull(), _rating_rule(event["rating"], F.col("_text"))).alias("rating"),
        F.when(ok, event["timestamp"]).alias("payload_time"),
    )
