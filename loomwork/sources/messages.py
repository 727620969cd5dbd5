"""The click message log: broker columns plus base64 key and JSON value.

``click_log`` has the columns of a Kafka source (key, value, topic,
partition, offset, timestamp in epoch milliseconds).  Rows equal in (topic,
partition, offset) are redeliveries of one message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ITEM_SCHEMA = (
    "struct<coupon:string,item_id:string,item_name:string,item_revenue_in_usd:double,"
    "price_in_usd:double,quantity:bigint>"
)

# Declared schema of a click event.  Extra fields are ignored; a field whose
# JSON type does not fit is NULL while the others keep their values.
CLICK_EVENT_SCHEMA = (
    "device string, "
    "ecommerce struct<purchase_revenue_in_usd:double,total_item_quantity:bigint,unique_items:bigint>, "
    "event_name string, event_previous_timestamp bigint, event_timestamp bigint, "
    "geo struct<city:string,state:string>, "
    f"items array<{ITEM_SCHEMA}>, "
    "traffic_source string, user_first_touch_timestamp bigint, user_id string"
)

EVENT_FIELDS = [
    "device", "event_name", "event_previous_timestamp", "event_timestamp", "user_first_touch_timestamp",
    "user_id", "traffic_source", "geo", "ecommerce", "items",
]


def base64_text(c) -> Column:
    """Standard base64 to UTF-8 text; NULL when not base64 or not valid UTF-8."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_validate_utf8(F.try_to_binary(c, F.lit("base64")).cast("string"))


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per message: redeliveries (same key, topic, partition, offset) collapse."""
    return log.dropDuplicates(["key", "topic", "partition", "offset"])


def decode_messages(log: DataFrame) -> DataFrame:
    """Decode key and value: ``key_text``, ``value_text``, ``kafka_timestamp`` and
    the click event fields.  ``decodable`` is true when the value is a JSON object.
    """
    text = base64_text("value")
    parsed = log.select(
        "*",
        base64_text("key").alias("key_text"),
        text.alias("value_text"),
    ).select(
        "*",
        F.timestamp_millis("timestamp").alias("kafka_timestamp"),
        F.from_json("value_text", CLICK_EVENT_SCHEMA).alias("__e"),
        F.coalesce(
            F.schema_of_variant(F.try_parse_json("value_text")).startswith("OBJECT"), F.lit(False)
        ).alias("decodable"),
    )
    return parsed.select("*", *[F.col(f"__e.{c}").alias(c) for c in EVENT_FIELDS]).drop("__e")


def decoded(log: DataFrame) -> DataFrame:
    """Distinct messages of the log, decoded."""
    return decode_messages(distinct_messages(log))


def json_type(schema_text: Column) -> Column:
    """JSON type name of a variant's schema text."""
    return (
        F.when(schema_text.startswith("OBJECT"), "object")
        .when(schema_text.startswith("ARRAY"), "array")
        .when(schema_text == "STRING", "string")
        .when(schema_text == "BOOLEAN", "boolean")
        .when(schema_text == "VOID", "null")
        .otherwise("number")
    )


def json_shape(text: Column) -> Column:
    """Top-level field names in binary order, each with its JSON type, or 'invalid'."""
    # Types come from the map's own values: looking each key up would parse the text once per field.
    types = F.transform_values(F.from_json(text, "map<string,variant>"), lambda _, v: json_type(F.schema_of_variant(v)))
    fields = F.array_sort(F.map_entries(types))
    shape = F.array_join(F.transform(fields, lambda f: F.concat(f["key"], F.lit(":"), f["value"])), ",")
    is_object = F.coalesce(F.schema_of_variant(F.try_parse_json(text)).startswith("OBJECT"), F.lit(False))
    return F.when(is_object, shape).otherwise(F.lit("invalid"))
