"""Serialize rows to JSON messages and deserialize them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailwake.functions.json_objects import extract_scalar_fields
from tailwake.functions.sql import sql_array, sql_name
from tailwake.operators.common.missing import all_not_null, missing_reason

# Shipment message fields and their SQL types, in serialization order.
SHIPMENT_FIELDS: Mapping[str, str] = {
    "shipment_id": "string",
    "order_id": "string",
    "carrier": "string",
    "status": "string",
    "origin": "string",
    "destination": "string",
    "weight_kg": "double",
    "estimated_delivery": "string",
    "timestamp": "string",
}
# Fields required to build a report's graph and its audit log entry, respectively.
GRAPH_FIELDS = tuple(
    name for name in SHIPMENT_FIELDS if name not in ("status", "timestamp")
)
LOG_FIELDS = ("shipment_id", "status", "carrier", "origin", "destination")

MESSAGE_KEYS = ("partition_id", "msg_offset")
# Unkeyed messages have no ordering guarantee across partitions, but this sort is deterministic.
ARRIVAL_ORDER = ("msg_offset", "partition_id")

_TEXT_TYPES = ("string", "date", "timestamp", "timestamp_ntz")
_LOG_LINE_FORMAT = "[offset %d] shipment=%s  status=%s  carrier=%s  %s → %s"
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def json_payload(columns: Sequence[str | Column]) -> Column:
    """Serialize the columns to a UTF-8 JSON object with explicit nulls and UTC timestamps."""
    fields = (
        sql_name(column) if isinstance(column, str) else column for column in columns
    )
    return (
        F.to_json(F.struct(*fields), _WRITE_OPTIONS).cast("binary").alias("msg_value")
    )


def shipment_payload() -> Column:
    """Serialize a status report to a shipment message payload."""
    scan_time = F.col("event_ts").alias("timestamp")
    return json_payload(
        [scan_time if name == "timestamp" else name for name in SHIPMENT_FIELDS]
    )


def encode_messages(
    df: DataFrame, columns: Sequence[str] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Serialize each row to ``msg_value`` using `json_payload`."""
    return df.select(*keep, json_payload(columns or df.columns))


def encode_shipments(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize each report to ``msg_value`` using `shipment_payload`."""
    return events.select(*keep, shipment_payload())


def decode_row(schema: StructType) -> Column:
    """Deserialize a `json_payload` of any schema to a struct, separate from the envelope."""
    return F.from_json(F.col("msg_value").cast("string"), schema, _WRITE_OPTIONS)


def decode_messages(
    messages: DataFrame, fields: Mapping[str, str], required: Sequence[str] = ()
) -> DataFrame:
    """Parse the JSON object in ``msg_value`` into one typed column per field, plus ``error``.

    ``fields`` maps names to SQL string, date, timestamp, numeric or boolean types. A field that is
    missing, null or of the wrong JSON type becomes null. ``error`` is ``malformed`` unless the
    payload is valid UTF-8 containing exactly one standard JSON object, ``incomplete`` if a required
    field is null, and null otherwise. Invalid payloads never fail the job.

    Spark's parser rejects some valid JSON, such as very deep nesting, and parses negative zero as
    zero. Only those payloads and malformed ones fall back to the Python parser.
    """
    # Spark's parser ignores trailing content. To detect it, wrap the payload in an array followed
    # by a sentinel derived from its hash, and require that exactly those two elements are parsed.
    sentinel = "string(xxhash64(msg_value))"
    wrapped = f"""concat('{{"list":[', string(msg_value), ',{{"_end":"', {sentinel}, '"}}]}}')"""
    variant_fields = ", ".join(f"{sql_name(name)} variant" for name in fields)
    schema = f"list array<struct<{variant_fields}, _end string>>, corrupt string"
    is_well_formed = (
        "is_valid_utf8(string(msg_value)) AND _parsed.corrupt IS NULL AND _object IS NOT NULL "
        f"AND size(_parsed.list) = 2 AND get(_parsed.list, 1)._end = {sentinel}"
    )
    raw_values = sql_array(
        _field_text_sql(sql_name(name), dtype) for name, dtype in fields.items()
    )
    typed_values = ", ".join(
        f"{_try_cast_sql(f'_texts[{i}]', dtype)} AS {sql_name(name)}"
        for i, (name, dtype) in enumerate(fields.items())
    )
    float_indices = (
        i for i, dtype in enumerate(fields.values()) if dtype in ("double", "float")
    )
    has_zero = " OR ".join(f"_texts[{i}] = '0'" for i in float_indices) or "false"
    needs_fallback = F.expr(
        rf"_texts IS NULL OR ({has_zero}) AND string(msg_value) RLIKE r':\s*-0'"
    )
    fallback_values = extract_scalar_fields(
        F.when(needs_fallback, F.col("msg_value")),
        {name: dtype in _TEXT_TYPES for name, dtype in fields.items()},
    )
    error = F.when(F.col("_malformed"), "malformed").when(
        ~all_not_null(required), "incomplete"
    )
    # Each generator yields one row and acts as a barrier to predicate pushdown, which would
    # otherwise repeat the parsing for every column referenced by a downstream filter.
    parsed = F.explode(F.array(F.from_json(F.expr(wrapped), schema, _READ_OPTIONS)))
    return (
        messages.withColumn("_parsed", parsed)
        .withColumn("_object", F.expr("get(_parsed.list, 0)"))
        .selectExpr(
            *messages.columns,
            f"explode(array(if({is_well_formed}, {raw_values}, null))) _texts",
        )
        .withColumn("_texts", F.coalesce(fallback_values, "_texts"))
        .selectExpr(
            *messages.columns,
            f"inline(array(({typed_values}, _texts IS NULL AS _malformed)))",
        )
        .withColumn("error", error)
        .drop("_malformed")
    )


def _field_text_sql(name: str, dtype: str) -> str:
    """Build SQL that extracts a field of ``_object`` as a string.

    The string can be cast to ``dtype`` only if the field has the matching JSON type.
    """
    if dtype in _TEXT_TYPES:
        # Strings are the only JSON values that can be cast to binary.
        return f"string(try_cast(_object.{name} AS binary))"
    return f"to_json(_object.{name})"


def _try_cast_sql(expr: str, dtype: str) -> str:
    if dtype == "boolean":
        return f"map('true', true, 'false', false)[{expr}]"
    return f"try_cast({expr} AS {dtype})"


def decode_shipments(messages: DataFrame) -> DataFrame:
    """Apply `decode_messages` to shipment messages, with the scan time as ``timestamp_text``."""
    decoded = decode_messages(messages, SHIPMENT_FIELDS, GRAPH_FIELDS)
    return decoded.withColumnRenamed("timestamp", "timestamp_text")


def decode_required_fields(
    messages: DataFrame, required: Sequence[str] = GRAPH_FIELDS
) -> DataFrame:
    """Decode the required fields and status, keeping the raw payload only for invalid messages."""
    fields = {name: SHIPMENT_FIELDS[name] for name in (*required, "status")}
    decoded = decode_messages(
        messages.select(*MESSAGE_KEYS, "msg_value"), fields, required
    )
    return decoded.withColumn("msg_value", F.expr("if(error IS NULL, null, msg_value)"))


def filter_valid_messages(decoded: DataFrame) -> DataFrame:
    """Return the messages that decoded without an error."""
    return decoded.filter("error IS NULL").drop("error", "msg_value")


def rejected(decoded: DataFrame, required: Sequence[str] = GRAPH_FIELDS) -> DataFrame:
    """Return the partition, offset, raw payload and rejection reason of each invalid message."""
    reason = F.when(F.col("error") == "incomplete", missing_reason(required)).otherwise(
        "malformed"
    )
    return decoded.filter("error IS NOT NULL").select(
        *MESSAGE_KEYS, "msg_value", reason.alias("reason")
    )


def build_shipment_log(messages: DataFrame) -> DataFrame:
    """Build an audit log with one human-readable ``line`` per decoded message."""
    line = F.format_string(_LOG_LINE_FORMAT, "msg_offset", *LOG_FIELDS)
    return messages.select(*MESSAGE_KEYS, *LOG_FIELDS, line.alias("line"))


def compute_partition_stats(messages: DataFrame) -> DataFrame:
    """Compute the message count, byte count, offset range and skipped offsets per partition.

    Supports both batch and streaming DataFrames.
    """
    return messages.groupBy("topic", "partition_id").agg(
        F.expr("count(*) AS n_messages"),
        F.expr("min(msg_offset) AS first_offset"),
        F.expr("max(msg_offset) AS last_offset"),
        F.expr("max(msg_offset) - min(msg_offset) - count(*) + 1 AS n_skipped"),
        F.expr("sum(coalesce(length(msg_value), 0)) AS n_bytes"),
    )
