"""Schemas of the message log, the group directory and the reports."""

from pyspark.sql import types as T

LOG_COLUMNS = ["id", "sender", "receiver", "date", "message"]

# The log as headerless CSV files carry it: five positional string fields.
LOG_CSV_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in LOG_COLUMNS])

# The log as the source database holds it.
LOG_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), True)]
    + [T.StructField(name, T.StringType(), True) for name in LOG_COLUMNS[1:]]
)

DIRECTORY_SCHEMA = T.StructType(
    [T.StructField("group", T.StringType(), True), T.StructField("username", T.StringType(), True)]
)

REPORT_SCHEMA = T.StructType(
    [T.StructField("group", T.StringType(), True), T.StructField("messages_per_user", T.DoubleType(), True)]
)

IMPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Messages as the chat server delivers them: a row can come again, and late.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType(), True),
        T.StructField("sent_ms", T.LongType(), True),
        T.StructField("sender", T.StringType(), True),
        T.StructField("receiver", T.StringType(), True),
        T.StructField("message", T.StringType(), True),
    ]
)
