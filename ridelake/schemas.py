"""Fixed record types of the inputs and published tables."""

from pyspark.sql import types as T

TRIP = T.StructType([
    T.StructField("VendorID", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.TimestampType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.IntegerType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
])

ZONE = T.StructType([
    T.StructField("LocationID", T.LongType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

RIDE_EVENT = T.StructType([
    T.StructField("rideId", T.LongType()),
    T.StructField("isStart", T.BooleanType()),
    T.StructField("startTime", T.TimestampType()),
    T.StructField("endTime", T.TimestampType()),
    T.StructField("startLon", T.FloatType()),
    T.StructField("startLat", T.FloatType()),
    T.StructField("endLon", T.FloatType()),
    T.StructField("endLat", T.FloatType()),
    T.StructField("passengerCnt", T.ShortType()),
    T.StructField("taxiId", T.LongType()),
    T.StructField("driverId", T.LongType()),
])

FARE = T.StructType([
    T.StructField("rideId", T.LongType()),
    T.StructField("taxiId", T.LongType()),
    T.StructField("driverId", T.LongType()),
    T.StructField("startTime", T.TimestampType()),
    T.StructField("paymentType", T.StringType()),
    T.StructField("tip", T.FloatType()),
    T.StructField("tolls", T.FloatType()),
    T.StructField("totalFare", T.FloatType()),
])

CLICK_MESSAGE = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

TRANSACTION_MESSAGE = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

SPEND_REPORT = T.StructType([
    T.StructField("account_id", T.LongType(), False),
    T.StructField("log_ts", T.TimestampType(), False),
    T.StructField("amount", T.LongType(), False),
])

# Column types of the published distance mart table.
DISTANCE_MART_DDL = (
    "percent_rank DECIMAL(3,2), total_trips INTEGER, min_distance DECIMAL(6,2), "
    "median_distance DECIMAL(6,2), median_duration DECIMAL(6,2), "
    "median_total_amount DECIMAL(6,2), median_tip_amount DECIMAL(6,2), "
    "dur_total_amount DECIMAL(6,2), dur_tip_amount DECIMAL(6,2)"
)
