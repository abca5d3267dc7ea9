"""JSON codecs for event messages, as column expressions.

Decoding is lenient about value types and strict about keys: a payload is an
event when it is a JSON object holding all five event keys (case-sensitive).
A present key of the wrong type is coerced rather than rejected:

================================  ================  ====================
JSON value                        long field        ``behavior``
================================  ================  ====================
integer                           itself, exactly   its JSON text
decimal or exponent number        toward zero       as ``1.0``, ``-2.5``
text holding a number             toward zero       the text
``true`` / ``false``              1 / 0             ``true`` / ``false``
``null``                          0                 ``null``
other text                        0                 the text
array or object                   0                 empty string
integer beyond 64 bits            0                 its JSON text
================================  ================  ====================

Parsing uses Spark's VARIANT type, which keeps the JSON type of every value,
so JSON ``null`` and a missing key stay distinguishable and big integers stay
exact. Text after the closing brace is ignored, and with
:func:`clickpulse.session.allow_repeated_json_keys` a repeated key keeps its
last value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickpulse.schemas import EVENT_COLUMNS


# A decimal number without exponent; its first group is the whole part.
DECIMAL_TEXT = r"^\s*([+-]?[0-9]+)\.[0-9]*\s*$"
# A number with a point or an exponent anywhere in a payload.
WRITTEN_DECIMAL = r"[0-9][.eE]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_payload(value: Column | str) -> Column:
    """A message payload (BINARY or STRING) as VARIANT; NULL when it is not JSON."""
    return F.try_parse_json(_col(value).cast("string"))


def _path(key: str) -> str:
    return f"$.{key}"


def has_key(parsed: Column, key: str) -> Column:
    """True when ``parsed`` is an object holding ``key``, even with a JSON null."""
    return F.try_variant_get(parsed, _path(key), "variant").isNotNull()


def coerce_long(parsed: Column, key: str) -> Column:
    """The value at ``key`` coerced to BIGINT as in the module table."""
    path = _path(key)
    # A decimal number in text is cut at its point, since decimal types would round a long one.
    whole = F.regexp_extract(F.try_variant_get(parsed, path, "string"), DECIMAL_TEXT, 1)
    return F.coalesce(
        F.try_variant_get(parsed, path, "long"),
        F.when(whole != "", whole.try_cast("long")),
        # Exponents, and text that isn't a number.
        F.try_variant_get(parsed, path, "decimal(38,18)").try_cast("long"),
        F.lit(0).cast("long"),
    )


def behavior_text(parsed: Column, payload: Column | str = "value", key: str = "behavior") -> Column:
    """The value at ``key`` as text, as in the module table.

    A parsed 1.0 no longer differs from 1, so the few payloads with a decimal or
    exponent number are read again for its text.
    """
    path = _path(key)
    raw = F.to_json(F.try_variant_get(parsed, path, "variant"))
    first = F.substring(raw, 1, 1)
    written = F.from_json(_col(payload).cast("string"), f"{key} string")[key]
    return (
        F.when(raw.isNull(), F.lit(None).cast("string"))
        .when(first == '"', F.try_variant_get(parsed, path, "string"))
        .when(first.isin("{", "["), F.lit(""))
        .when(raw.rlike("^-?[0-9]") & _col(payload).cast("string").rlike(WRITTEN_DECIMAL), F.coalesce(written, raw))
        .otherwise(raw)
    )


def all_event_keys(parsed: Column) -> Column:
    """True when the payload is an object with all five event keys."""
    cond = F.lit(True)
    for key in EVENT_COLUMNS:
        cond = cond & has_key(parsed, key)
    return cond


def decoded_event_columns(parsed: Column, payload: Column | str = "value") -> list[Column]:
    """The five typed event columns decoded from a payload and its parsed form."""
    return [
        coerce_long(parsed, "userid").alias("userid"),
        coerce_long(parsed, "itemid").alias("itemid"),
        coerce_long(parsed, "categoryid").alias("categoryid"),
        behavior_text(parsed, payload).alias("behavior"),
        coerce_long(parsed, "timestamp").alias("timestamp"),
    ]


def event_json(prefix: str | None = None) -> Column:
    """Compact JSON of the five event fields, keys in wire order.

    Quotes, backslashes and control characters in ``behavior`` are escaped;
    other characters, Unicode included, are written as they are.
    """
    cols = [F.col(c if prefix is None else f"{prefix}.{c}").alias(c) for c in EVENT_COLUMNS]
    return F.to_json(F.struct(*cols))
