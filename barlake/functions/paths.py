"""Build and parse the partition paths of month files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.schemas import ASSET_MONTH_KEY

DATA_FOLDER = "data/"
FILE_SUFFIX = ".parquet"

# ticker/exchange/YYYY/MM/ticker_exchange_YYYYMM.parquet; takes the asset-month key twice.
KEY_FORMAT = "%s/%s/%d/%02d/%s_%s_%d%02d" + FILE_SUFFIX

# File names are limited to 255 bytes; the remainder is reserved for separators, date and suffix.
MAX_NAME_BYTES = 235

NO_ASSET_ERROR = "no asset"
UNSTORABLE_NAME_ERROR = "name cannot be stored"


def object_key() -> Column:
    """Build the replica object key for a row's asset-month. Values are not escaped."""
    return F.format_string(KEY_FORMAT, *ASSET_MONTH_KEY, *ASSET_MONTH_KEY)


def local_path() -> Column:
    """Build the path for a row's asset-month, relative to the archive root."""
    return F.concat(F.lit(DATA_FOLDER), object_key())


def month_path(ticker: str, exchange: str, year: int, month: int) -> str:
    """Return :func:`local_path` for a single asset-month as a Python string."""
    return DATA_FOLDER + KEY_FORMAT % ((ticker, exchange, year, month) * 2)


def name_error() -> Column:
    """Return the validation error if a row's asset cannot be used in a file name, else null."""
    name = F.concat("ticker", "exchange")
    # Characters that the archive escapes take three bytes each. Short names skip the regex check.
    escape_count = F.regexp_count(name, F.lit(r"[\p{Punct}\p{Cntrl}]"))
    num_bytes = F.octet_length(name)
    too_long = (3 * num_bytes > MAX_NAME_BYTES) & (
        num_bytes + 2 * escape_count > MAX_NAME_BYTES
    )
    return F.when(name.isNull(), NO_ASSET_ERROR).when(
        too_long | name.contains("\0"), UNSTORABLE_NAME_ERROR
    )


def parse_path_month(path: Column, named_folders: bool = True) -> Column:
    """Parse a Parquet file's four parent directories into an asset-month struct, or null.

    With ``named_folders``, Hive-style partition directories such as ``ticker=a%2Fb`` are decoded
    to their values. The month is not range-checked.
    """
    parts = F.split(path, "/")
    values = []
    for depth, name in enumerate(ASSET_MONTH_KEY):
        folder = F.try_element_at(parts, F.lit(depth - len(ASSET_MONTH_KEY) - 1))
        values.append(_folder_value(folder, name) if named_folders else folder)
    ticker, exchange, year, month = values
    number_pattern = r"\A[0-9]{1,4}\z"
    has_all_parts = F.size(parts) > len(ASSET_MONTH_KEY)
    return F.when(
        path.endswith(FILE_SUFFIX)
        & has_all_parts
        & year.rlike(number_pattern)
        & month.rlike(number_pattern),
        _asset_month(ticker, exchange, year, month),
    )


def parse_key_month(path: Column) -> Column:
    """Like :func:`parse_path_month`, for a path that is exactly an object key or a local path.

    The file name repeats the directory names, which disambiguates tickers containing ``/``.
    """
    pattern = rf"(?s)\A(?:{DATA_FOLDER})?(.*)/(.*)/([0-9]+)/([0-9]{{2}})/\1_\2_\3\4\.parquet\z"
    parts = (F.regexp_extract(path, pattern, group) for group in (1, 2, 3, 4))
    return F.when(path.rlike(pattern), _asset_month(*parts))


def _asset_month(
    ticker: Column, exchange: Column, year: Column, month: Column
) -> Column:
    return F.struct(
        ticker.alias("ticker"),
        exchange.alias("exchange"),
        year.try_cast("int").alias("year"),
        month.try_cast("int").alias("month"),
    )


def _folder_value(folder: Column, column_name: str) -> Column:
    prefix = f"{column_name}="
    value = F.substr(folder, F.lit(len(prefix) + 1))
    return F.when(folder.startswith(prefix), percent_decode(value)).otherwise(folder)


def percent_decode(text: Column) -> Column:
    """Decode only ``%XX``. Plain ``url_decode`` also decodes ``+`` and fails on a bare ``%``."""
    text = F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
