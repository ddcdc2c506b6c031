"""Table schemas and column lists shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 stored ride columns, in table order.
RIDE_COLUMNS = [
    "ride_id", "rider_id", "driver_id", "city",
    "pickup_lat", "pickup_lng", "drop_lat", "drop_lng",
    "request_ts", "distance_km", "base_fare", "surge_multiplier", "final_fare",
    "payment_type", "vehicle_type", "ride_status", "rider_rating", "driver_rating",
]

RIDE_TYPES = {
    "ride_id": T.LongType(),
    "rider_id": T.LongType(),
    "driver_id": T.LongType(),
    "city": T.StringType(),
    "pickup_lat": T.DecimalType(9, 6),
    "pickup_lng": T.DecimalType(9, 6),
    "drop_lat": T.DecimalType(9, 6),
    "drop_lng": T.DecimalType(9, 6),
    "request_ts": T.TimestampNTZType(),
    "distance_km": T.DecimalType(6, 2),
    "base_fare": T.DecimalType(8, 2),
    "surge_multiplier": T.DecimalType(3, 2),
    "final_fare": T.DecimalType(8, 2),
    "payment_type": T.StringType(),
    "vehicle_type": T.StringType(),
    "ride_status": T.StringType(),
    "rider_rating": T.DecimalType(2, 1),
    "driver_rating": T.DecimalType(2, 1),
}

RIDES_SCHEMA = T.StructType([T.StructField(c, RIDE_TYPES[c], True) for c in RIDE_COLUMNS])

DRIVERS_SCHEMA = T.StructType([
    T.StructField("driver_id", T.LongType(), True),
    T.StructField("driver_name", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("vehicle_type", T.StringType(), True),
    T.StructField("rating", T.DecimalType(2, 1), True),
    T.StructField("joined_date", T.DateType(), True),
    T.StructField("is_active", T.BooleanType(), True),
])

RIDERS_SCHEMA = T.StructType([
    T.StructField("rider_id", T.LongType(), True),
    T.StructField("rider_name", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("signup_date", T.DateType(), True),
])

HOURLY_COLUMNS = ["city", "hour_bucket", "ride_requests", "completed_rides", "avg_surge", "revenue"]

HOURLY_SCHEMA = T.StructType([
    T.StructField("city", T.StringType(), True),
    T.StructField("hour_bucket", T.TimestampNTZType(), True),
    T.StructField("ride_requests", T.LongType(), True),
    T.StructField("completed_rides", T.LongType(), True),
    T.StructField("avg_surge", T.DoubleType(), True),
    T.StructField("revenue", T.DecimalType(18, 2), True),
])

EXPORT_LINES_SCHEMA = T.StructType([
    T.StructField("export_file", T.StringType(), True),
    T.StructField("landed_at", T.TimestampNTZType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("line", T.StringType(), True),
])

# Columns that may never be null in a stored ride.
REQUIRED_RIDE_COLUMNS = [
    "ride_id", "city", "pickup_lat", "pickup_lng", "drop_lat", "drop_lng",
    "request_ts", "distance_km", "base_fare", "final_fare", "vehicle_type", "ride_status",
]

# Longest allowed text per string column, in characters.
MAX_TEXT_LENGTH = {"city": 50, "payment_type": 20, "vehicle_type": 20, "ride_status": 20}

COMPLETED = "completed"
CANCELLED = "cancelled"
