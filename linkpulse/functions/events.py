"""Click messages: decoding the JSON payloads of the click topic, and encoding them.

A payload must be strict UTF-8 JSON holding one object.  Its fields:

* ``short_code`` must be present and a string, else the message is rejected
  with ``missing_code``;
* ``original_url`` absent gives ``''``, JSON null stays NULL, a string is kept;
* ``timestamp`` absent or null gives NULL; a JSON number gives its double;
  numeric text (sign, fraction, exponent, NaN or Infinity in any case) is
  converted; any other value is rejected with ``bad_timestamp``.

Checks apply in the order malformed, missing_code, bad_timestamp.  Extra
keys are ignored; a repeated key keeps its last value.  Everything runs as built-in expressions on the variant
type, so decoding stays in generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MALFORMED = "malformed"
MISSING_CODE = "missing_code"
BAD_TIMESTAMP = "bad_timestamp"

#: Session setting under which a repeated key keeps its last value.
LAST_KEY_WINS = "spark.sql.variant.allowDuplicateKeys"
_NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_NAN_TEXT = r"^(?i)[+-]?nan$"
_POS_INF_TEXT = r"^(?i)\+?inf(inity)?$"
_NEG_INF_TEXT = r"^(?i)-inf(inity)?$"
_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _numeric_text_to_double(text: Column) -> Column:
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    return (F.when(t.rlike(_NUMERIC_TEXT), t.try_cast("double"))
            .when(t.rlike(_NAN_TEXT), F.lit(float("nan")))
            .when(t.rlike(_POS_INF_TEXT), F.lit(float("inf")))
            .when(t.rlike(_NEG_INF_TEXT), F.lit(float("-inf"))))


def with_decoded(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add short_code, original_url, timestamp and reject_reason decoded from ``value_col``.

    The payload is parsed once into a variant, its three fields are looked
    up once, and the checks read those columns; each stage is its own
    projection, so no parse or lookup is repeated per row.  Filters on the
    result stay above the decoding, or they would repeat it for each column
    they read.  Rejected messages get NULL fields.
    """
    text = F.col(value_col).cast("string")
    body = F.btrim(text, F.lit(" \t\n\r"))
    framed = F.is_valid_utf8(text) & body.startswith("{") & body.endswith("}")
    # The parser stops after the first value.  Inside a list and inside an object, whatever follows
    # the payload breaks one of the two, or shows as a second element.
    conf = messages.sparkSession.conf
    before = conf.get(LAST_KEY_WINS)
    conf.set(LAST_KEY_WINS, "true")
    staged = messages.withColumn("_list", F.when(framed, F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))))
    single = (F.try_variant_get("_list", "$[1]", "variant").isNull()
              & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull())
    staged = staged.withColumn("_v", F.when(F.col("_list").isNotNull() & single,
                                            F.try_variant_get("_list", "$[0]", "variant"))).drop("_list")
    if not messages.isStreaming:  # a stream reads the setting when it starts
        conf.set(LAST_KEY_WINS, before)
    staged = staged.withColumns({
        "_is_object": F.col("_v").isNotNull(),
        "_code_v": F.try_variant_get("_v", "$.short_code", "variant"),
        "_url_v": F.try_variant_get("_v", "$.original_url", "variant"),
        "_ts_v": F.try_variant_get("_v", "$.timestamp", "variant"),
    })
    staged = staged.withColumns({
        "_code_ok": F.coalesce(F.schema_of_variant("_code_v") == F.lit("STRING"), F.lit(False)),
        "_code": F.try_variant_get("_code_v", "$", "string"),
        "_url": (F.when(F.col("_url_v").isNull(), F.lit(""))
                 .when(F.is_variant_null("_url_v"), F.lit(None).cast("string"))
                 .otherwise(F.try_variant_get("_url_v", "$", "string"))),
        "_ts_type": F.schema_of_variant("_ts_v"),
        "_ts_text": F.try_variant_get("_ts_v", "$", "string"),
        "_ts_absent": F.col("_ts_v").isNull() | F.coalesce(F.is_variant_null("_ts_v"), F.lit(False)),
    })
    staged = staged.withColumn(
        "_ts", F.when(F.col("_ts_type").isin(*_NUMBER_TYPES) | F.col("_ts_type").startswith("DECIMAL"),
                      F.col("_ts_text").try_cast("double"))
        .when(F.col("_ts_type") == F.lit("STRING"), _numeric_text_to_double(F.col("_ts_text"))))
    reason = (F.when(~F.col("_is_object"), F.lit(MALFORMED))
              .when(~F.col("_code_ok"), F.lit(MISSING_CODE))
              .when(~(F.col("_ts_absent") | F.col("_ts").isNotNull()), F.lit(BAD_TIMESTAMP)))
    staged = staged.withColumn("reject_reason", reason)
    kept = F.col("reject_reason").isNull()
    staged = staged.withColumns({
        "short_code": F.when(kept, F.col("_code")),
        "original_url": F.when(kept, F.col("_url")),
        "timestamp": F.when(kept & ~F.col("_ts_absent"), F.col("_ts")),
    })
    columns = dict.fromkeys([*messages.columns, "reject_reason", "short_code", "original_url", "timestamp"])
    return staged.select(F.inline(F.array(F.struct(*columns))))


def decode_messages(messages: DataFrame) -> DataFrame:
    """One row per message: seq, the three click fields, and reject_reason."""
    return with_decoded(messages.select("seq", "value")).select(
        "seq", "short_code", "original_url", "timestamp", "reject_reason")


def encode_value(short_code: Column, original_url: Column, timestamp: Column) -> Column:
    """UTF-8 JSON object with exactly the three event fields; NULLs written as null.

    A NaN or infinite time is written as text ("NaN", "Infinity"), which the
    decoder reads back as the same double; strict JSON has no such number.
    """
    ts_special = F.isnan(timestamp) | timestamp.isin(float("inf"), float("-inf"))
    body = F.struct(
        short_code.alias("short_code"),
        original_url.alias("original_url"),
        F.when(~ts_special, timestamp).alias("timestamp"),
    )
    json = F.to_json(body, {"ignoreNullFields": "false"})
    special = F.when(F.isnan(timestamp), F.lit('"NaN"')).when(
        timestamp > 0, F.lit('"Infinity"')).otherwise(F.lit('"-Infinity"'))
    json = F.when(ts_special, F.regexp_replace(json, r'"timestamp":null\}$', F.concat(F.lit('"timestamp":'), special, F.lit("}")))).otherwise(json)
    return json.cast("binary")


def encode_events(events: DataFrame) -> DataFrame:
    """Click rows as (seq, value) messages."""
    return events.select(
        "seq",
        encode_value(F.col("short_code"), F.col("original_url"), F.col("timestamp")).alias("value"),
    )
