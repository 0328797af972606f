"""Record schemas and the built-in status dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The nine fields a log record carries, as declared for JSON-lines input.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("responseTime", T.DoubleType()),
        T.StructField("statusCode", T.IntegerType()),
        T.StructField("host", T.StringType()),
        T.StructField("env", T.StringType()),
    ]
)
RECORD_FIELDS = [f.name for f in RECORD_SCHEMA.fields]

# A landed log record: the nine fields plus the collector's acceptance time.
LANDED_SCHEMA = T.StructType(
    RECORD_SCHEMA.fields + [T.StructField("received_at", T.TimestampNTZType())]
)
LANDED_FIELDS = [f.name for f in LANDED_SCHEMA.fields]

# One delivered line of a JSON-lines file.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)

# Cleaned records: event time parsed, date and hour added.
CLEANED_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("service", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("responseTime", T.DoubleType()),
        T.StructField("statusCode", T.IntegerType()),
        T.StructField("host", T.StringType()),
        T.StructField("env", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("date", T.StringType()),
        T.StructField("hour", T.IntegerType()),
    ]
)

METRIC_FIELDS = ["totalLogs", "avgResponseTime", "errorCount", "errorRate"]
METRICS_SCHEMA = T.StructType(
    [
        T.StructField("service", T.StringType()),
        T.StructField("env", T.StringType()),
        T.StructField("totalLogs", T.LongType()),
        T.StructField("avgResponseTime", T.DoubleType()),
        T.StructField("errorCount", T.LongType()),
        T.StructField("errorRate", T.DoubleType()),
    ]
)

# Scored rows of the rolling z-score detector.
ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("service", T.StringType()),
        T.StructField("env", T.StringType()),
        T.StructField("responseTime", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("mean_rt", T.DoubleType()),
        T.StructField("std_rt", T.DoubleType()),
        T.StructField("z_score", T.DoubleType()),
        T.StructField("is_anomaly", T.IntegerType()),
    ]
)

# Status codes and labels of the built-in six-code status dimension.
STATUS_DIMENSION = [
    (200, "ok"),
    (400, "bad_request"),
    (401, "auth_error"),
    (403, "forbidden"),
    (404, "not_found"),
    (500, "server_error"),
]
STATUS_DIMENSION_SCHEMA = "statusCode int, statusLabel string"


def status_dimension(spark: SparkSession) -> DataFrame:
    """The six-row status code to label table (fixed size, safe to broadcast)."""
    return spark.createDataFrame(STATUS_DIMENSION, STATUS_DIMENSION_SCHEMA)


def partitioned_schema(schema: T.StructType, partition_cols: list[str]) -> T.StructType:
    """Schema of a partitioned table as read back: partition columns move last."""
    data = [f for f in schema.fields if f.name not in partition_cols]
    parts = [schema[c] for c in partition_cols]
    return T.StructType(data + parts)
