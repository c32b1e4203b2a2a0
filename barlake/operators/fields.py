"""Schema evolution for extra fields sent by the price source.

Each extra field is stored in a string column of the same name. If Spark does not support the name,
or it collides case-insensitively with another, its special characters are escaped and a checksum of
the original name is appended.
"""

import re
import zlib
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from barlake.operators.bars import DELIVERY_COLUMNS
from barlake.schemas import ASSET_MONTH_KEY, BAR_KEY, MEASURE_COLUMNS, ORDER_COLUMNS

# Map column that holds a record's extra fields until it is stored.
EXTRA_FIELDS = "extra_fields"

# Once the archive has this many columns, further fields go into a single JSON overflow column.
MAX_COLUMNS = 500
OVERFLOW_COLUMN = "more_fields"

_RESERVED_COLUMNS = {
    *ASSET_MONTH_KEY,
    *BAR_KEY,
    *MEASURE_COLUMNS,
    *ORDER_COLUMNS,
    *DELIVERY_COLUMNS,
    EXTRA_FIELDS,
}
_RESERVED_COLUMNS |= {
    OVERFLOW_COLUMN,
    "row_id",
    "file_path",
    "file_pos",
    "file_rows",
    "file_size_bytes",
}
_RESERVED_COLUMNS |= {"open_interest", "is_new", "ends_file"}


def expand_extra_fields(
    records: DataFrame, stored_schema: StructType, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Expand the extra fields map, if present, into columns compatible with the stored schema."""
    if EXTRA_FIELDS not in records.columns:
        return records
    fields = F.col(EXTRA_FIELDS)
    field_to_column = _extra_field_columns(stored_schema)
    field_names = records.select(F.explode(F.map_keys(fields)).alias("name")).distinct()
    capacity = max(max_columns - len(stored_schema), 0)
    new_names = (
        field_names.filter(~F.col("name").isin(*field_to_column))
        .orderBy("name")
        .limit(capacity + 1)
        .collect()
    )
    used_names = _RESERVED_COLUMNS | {name.lower() for name in stored_schema.names}
    for (name,) in new_names[:capacity]:
        is_usable = name.lower() not in used_names and re.fullmatch(
            "[^_.`*~][^.`*~]*", name
        )
        field_to_column[name] = name if is_usable else _escape_with_checksum(name)
        used_names.add(field_to_column[name].lower())
    values = {
        column: F.try_element_at(fields, F.lit(name))
        for name, column in field_to_column.items()
    }
    if len(new_names) > capacity:
        overflow = F.map_filter(fields, lambda name, _: ~name.isin(*field_to_column))
        values[OVERFLOW_COLUMN] = F.when(F.size(overflow) > 0, F.to_json(overflow))
    return records.withColumns(values).drop(EXTRA_FIELDS)


def unpivot_extra_fields(bars: DataFrame) -> DataFrame:
    """Return one row per stored bar and non-null extra ``field``, with its string ``value``."""
    field_to_column = _extra_field_columns(bars.schema)
    map_args = (
        arg
        for name, column in field_to_column.items()
        for arg in (F.lit(name), F.col(column))
    )
    fields = F.create_map(*map_args).cast("map<string, string>")
    if OVERFLOW_COLUMN in bars.columns:
        overflow = F.from_json(
            F.coalesce(OVERFLOW_COLUMN, F.lit("{}")), "map<string, string>"
        )
        fields = F.map_concat(fields, overflow)
    return bars.select(*BAR_KEY, F.explode(fields).alias("field", "value")).dropna(
        subset="value"
    )


def _escape_with_checksum(name: str) -> str:
    escaped = re.sub("[.`*~%]|^_", lambda match: f"%{ord(match[0]):02X}", name)
    return f"{escaped}~{zlib.crc32(name.encode()):08x}"


def _extra_field_columns(schema: StructType) -> dict[str, str]:
    """Map the original name of each extra field in the schema to its column name."""
    columns = (
        f.name
        for f in schema
        if f.dataType == StringType() and f.name not in _RESERVED_COLUMNS
    )
    return {
        unquote(name[:-9]) if name[-9:-8] == "~" else name: name for name in columns
    }
