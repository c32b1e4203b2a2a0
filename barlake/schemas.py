"""Key columns and table schemas. Every timestamp is a ``timestamp_ntz`` interpreted as UTC."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ASSET_KEY = ["ticker", "exchange"]
ASSET_MONTH_KEY = [*ASSET_KEY, "year", "month"]
BAR_KEY = [*ASSET_KEY, "ts"]

PRICE_COLUMNS = ["open", "high", "low", "close"]
AMOUNT_COLUMNS = ["volume", "volume_notional", "trades_done"]
MEASURE_COLUMNS = [*PRICE_COLUMNS, *AMOUNT_COLUMNS]

# Arrival order, oldest first. Rows with equal values in these columns are duplicates.
DELIVERY_ORDER = ["batch_seq", "pos"]
RESPONSE_ORDER = ["request_id", "pos"]
ORDER_COLUMNS = ["batch_seq", "request_id", "pos"]

# Maps current column names to those used by legacy month files and their consumers.
LEGACY_COLUMN_NAMES = {
    "ts": "timestamp",
    "volume_notional": "volumeNotional",
    "trades_done": "tradesDone",
}

ASSET_FIELDS = "ticker string, exchange string"
ASSET_MONTH_FIELDS = f"{ASSET_FIELDS}, year int, month int"
MEASURE_FIELDS = """
    open double, high double, low double, close double,
    volume double, volume_notional double, trades_done bigint"""

BARS = f"{ASSET_FIELDS}, ts timestamp_ntz, {MEASURE_FIELDS}"

RECORDS = f"""
    batch_seq bigint, pos bigint, {ASSET_FIELDS}, received_at timestamp_ntz,
    date_text string, timestamp_text string, {MEASURE_FIELDS}, open_interest double"""

FILE_ROWS = f"row_id bigint, file_path string, {BARS}, note string"

REPLICA_ROWS = f"row_id bigint, year int, month int, {BARS}, note string"

TRADES = (
    f"trade_id bigint, {ASSET_FIELDS}, ts timestamp_ntz, price double, quantity double"
)

REQUESTS = f"""
    request_id bigint, {ASSET_FIELDS},
    start_date string, end_date string, specific_date string, requested_at timestamp_ntz"""

RESPONSES = f"""
    request_id bigint, {ASSET_FIELDS}, fetched_at timestamp_ntz, status_code int, body string"""

CALLS = f"request_id bigint, {ASSET_FIELDS}, start_sent date, end_sent date"

LANDED_RESPONSES = f"{RESPONSES}, start_sent date, end_sent date, fetch_error string"

ASSET_CONFIG = f"pos bigint, {ASSET_FIELDS}, start_date string"

ASSET_COMMANDS = (
    f"command_seq bigint, {ASSET_FIELDS}, command string, issued_at timestamp_ntz"
)

REGISTRY = f"""
    {ASSET_FIELDS}, is_active boolean, fetch_frequency_hours int,
    created_at timestamp_ntz, updated_at timestamp_ntz"""

LEDGER = f"""
    {ASSET_MONTH_FIELDS}, last_date_collected date, is_month_complete boolean,
    records_count bigint, stored_records bigint, last_bar_at timestamp_ntz, run_key string,
    file_size_bytes bigint, local_path string, object_key string,
    uploaded boolean, upload_attempts int, last_upload_attempt timestamp_ntz, upload_error string,
    created_at timestamp_ntz, updated_at timestamp_ntz"""

UPLOAD_ATTEMPTS = f"""
    attempt_seq bigint, {ASSET_MONTH_FIELDS},
    attempted_at timestamp_ntz, success boolean, error_message string"""

RUNS = f"""
    run_id bigint, {ASSET_FIELDS}, start_date date, end_date date,
    status string, records_fetched bigint, error_message string,
    started_at timestamp_ntz, completed_at timestamp_ntz, created_at timestamp_ntz"""

FILE_LISTING = "path string, store string, size_bytes bigint, modified_at timestamp_ntz"

QUARANTINE = f"run_key string, {ASSET_FIELDS}, reason string, record string"

JOURNAL = f"""
    run_key string, {ASSET_MONTH_FIELDS}, raw_rows bigint, records_count bigint,
    stored_before bigint, stored_records bigint,
    last_bar_at timestamp_ntz, file_size_bytes bigint"""


def conform_to_schema(
    df: DataFrame, schema: str | StructType, keep_others: bool = False
) -> DataFrame:
    """Select and cast the columns of ``schema``, filling those missing from ``df`` with nulls."""
    fields = _parse_ddl(schema) if isinstance(schema, str) else schema
    remaining_columns = {name: f"`{name}`" for name in df.columns}
    cast_exprs = [
        f"CAST({remaining_columns.pop(field.name, 'NULL')} AS {field.dataType.simpleString()}) `{field.name}`"
        for field in fields
    ]
    return df.selectExpr(
        *cast_exprs, *(remaining_columns.values() if keep_others else [])
    )


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return conform_to_schema(spark.range(1).limit(0), schema)


@cache
def _parse_ddl(schema: str) -> StructType:
    return StructType.fromDDL(schema)
