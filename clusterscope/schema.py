"""Column layout of a connection record.

A record has 42 positional fields: one duration, three categorical fields,
37 further numerics and the traffic label.  Typed tables add an id, the
capturing sensor and two timestamps in front.
"""

from pyspark.sql import types as T

# The 38 numeric fields of a connection record, in record order.
NUMERIC_COLUMNS = [
    "duration", "src_bytes", "dst_bytes", "land", "wrong_fragment", "urgent",
    "hot", "num_failed_logins", "logged_in", "num_compromised", "root_shell",
    "su_attempted", "num_root", "num_file_creations", "num_shells",
    "num_access_files", "num_outbound_cmds", "is_host_login", "is_guest_login",
    "count", "srv_count", "serror_rate", "srv_serror_rate", "rerror_rate",
    "srv_rerror_rate", "same_srv_rate", "diff_srv_rate", "srv_diff_host_rate",
    "dst_host_count", "dst_host_srv_count", "dst_host_same_srv_rate",
    "dst_host_diff_srv_rate", "dst_host_same_src_port_rate",
    "dst_host_srv_diff_host_rate", "dst_host_serror_rate",
    "dst_host_srv_serror_rate", "dst_host_rerror_rate",
    "dst_host_srv_rerror_rate",
]

# Categorical fields, at record positions 1, 2 and 3.
CATEGORICAL_COLUMNS = ["protocol_type", "service", "flag"]

LABEL_COLUMN = "label"

# The 42 record fields in positional order: duration, the three categoricals,
# the other 37 numerics, the label.
RECORD_FIELDS = (
    [NUMERIC_COLUMNS[0]] + CATEGORICAL_COLUMNS + NUMERIC_COLUMNS[1:] + [LABEL_COLUMN]
)

# Columns of a typed connection-record table.
CONN_RECORD_COLUMNS = ["conn_id", "sensor", "event_ts", "ingest_ts"] + RECORD_FIELDS

TEXT_FIELDS = set(CATEGORICAL_COLUMNS) | {LABEL_COLUMN}


def record_field_type(name: str) -> T.DataType:
    return T.StringType() if name in TEXT_FIELDS else T.DoubleType()


def record_schema() -> T.StructType:
    """Explicit schema of the 42 positional record fields."""
    return T.StructType([T.StructField(n, record_field_type(n), True) for n in RECORD_FIELDS])


def conn_record_schema() -> T.StructType:
    fields = [
        T.StructField("conn_id", T.LongType(), True),
        T.StructField("sensor", T.StringType(), True),
        T.StructField("event_ts", T.TimestampType(), True),
        T.StructField("ingest_ts", T.TimestampType(), True),
    ]
    return T.StructType(fields + list(record_schema().fields))
