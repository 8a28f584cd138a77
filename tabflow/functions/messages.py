"""JSON request and reply messages as typed columns.

Decoding uses Spark's VARIANT parser once per message and reads each field
only when its JSON type is right, so a string where a number is due, or a
fraction where an integer is due, is NULL on its own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.functions.parsing import finite

# The fields a scoring request may carry, with their types.
REQUEST_FIELDS = (
    ("id", "string"),
    ("budget", "double"),
    ("runtime", "double"),
    ("popularity", "double"),
    ("vote_count", "double"),
    ("release_year", "int"),
    ("original_language", "string"),
)

PREDICTION_TYPE = "struct<model:string,prediction:int,score:double>"
REPLY_SCHEMA = f"id string, predictions array<{PREDICTION_TYPE}>"

# Capture columns of a message topic.
CAPTURE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(value) -> Column:
    """Whether the text is one JSON object and nothing else (repeated keys allowed).

    As the only element of an array it must make an array of length 1, which
    text behind the object or a second object does not.
    """
    text = _col(value).cast("string")
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.json_object_keys(text).isNotNull() & F.coalesce(alone, F.lit(False))


def _decode_schema(fields) -> str:
    # Text fields are read as VARIANT so their JSON type can be checked; the
    # other fields take Spark's JSON typing, which already nulls a string where
    # a number is due and a fraction where an integer is due.
    return ", ".join(f"`{n}` {'variant' if t == 'string' else t}" for n, t in fields)


def decode_request(value, fields=REQUEST_FIELDS) -> list[Column]:
    """Typed request fields from the JSON text of a message.

    Absent fields and JSON null are NULL, unknown fields are ignored, a field of
    the wrong JSON type is NULL alone, a repeated key takes its last value, and
    a value that is NULL, empty or not a JSON object gives all fields NULL.
    """
    text = _col(value).cast("string")
    parsed = F.from_json(text, _decode_schema(fields))
    obj = is_json_object(text)
    out = []
    for n, t in fields:
        f = parsed[n]
        if t == "string":
            f = F.when(F.schema_of_variant(f) == "STRING", F.variant_get(f, "$", "string"))
        elif t == "double":
            f = finite(f)  # JSON typing takes the texts "NaN" and "Infinity" for numbers
        out.append(F.when(obj, f).alias(n))
    return out


def string_id(value) -> Column:
    """The string id of a JSON object message, else NULL."""
    return decode_request(value, (("id", "string"),))[0]


def reject_reason(value) -> Column:
    """Why a request cannot be scored, or NULL when it carries a string id."""
    value = _col(value)
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(~is_json_object(value), F.lit("malformed"))
        .when(string_id(value).isNull(), F.lit("no_id"))
    )


def encode_json(cols: dict[str, Column], keep_nulls: bool) -> Column:
    """One JSON object from named columns; NULL fields spelled `null` or left out."""
    options = {"ignoreNullFields": "false" if keep_nulls else "true"}
    return F.to_json(F.struct(*[c.alias(n) for n, c in cols.items()]), options)


def decode_reply(value) -> Column:
    """Reply text as `struct<id, predictions>`; NULL when not JSON."""
    return F.from_json(_col(value).cast("string"), REPLY_SCHEMA)
