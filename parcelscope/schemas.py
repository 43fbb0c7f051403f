"""Record layouts of the shipment data.

All input fields are text, exactly as trackers and exports deliver them;
numbers are parsed only by the operators that need them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 23 fields of a sensor reading, in record (and feed line) order.
READING_FIELDS = (
    "id", "type", "timestamp_created", "latitude", "longitude", "altitude",
    "accuracy", "bearing", "provider", "speed", "shipment_number", "sensor_id",
    "resolution", "power_consumption", "battery_percentage", "battery_temperature",
    "acceleration", "brightness", "orientation_fw_bw", "orientation_l_r",
    "temperature", "pressure", "relative_humidity",
)

# The 16 fields of an order export row, in file order.
ORDER_FIELDS = (
    "id", "shipment_number", "sender_id", "recipient_id", "route_id",
    "weight_value", "weight_unit", "status", "dangerous", "monitored",
    "lost_connection", "last_event_received", "pickup_time_period_start",
    "arrival_time_period_start", "arrival_delayed", "timestamp_created",
)

# The nine address fields every location document must carry, in print order.
LOCATION_FIELDS = (
    "name", "street", "house_number", "zip", "city", "state", "country",
    "latitude", "longitude",
)

DOCUMENT_FIELDS = ("doc_id",) + LOCATION_FIELDS


def text_schema(fields) -> T.StructType:
    """A schema of nullable text columns with the given names, in order."""
    return T.StructType([T.StructField(f, T.StringType(), True) for f in fields])


ORDER_SCHEMA = text_schema(ORDER_FIELDS)
DOCUMENT_SCHEMA = text_schema(DOCUMENT_FIELDS)

# One received feed line: arrival number, arrival time and the raw text.
FEED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), True),
    T.StructField("arrival_ts", T.TimestampType(), True),
    T.StructField("line", T.StringType(), True),
])

# A parsed reading: the feed's arrival columns followed by the 23 fields.
READING_SCHEMA = T.StructType(FEED_SCHEMA.fields[:2] + text_schema(READING_FIELDS).fields)
