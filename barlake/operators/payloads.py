"""Parse JSON responses from the price API.

A valid body is an array of envelopes, of which only the first is used::

    [{"ticker": ..., "baseCurrency": ..., "quoteCurrency": ..., "priceData": [entry, ...]}]

A body is first split into one raw JSON string per entry, and each entry is then parsed with
``ENTRY_SCHEMA``. This supports bodies of any size, and a type mismatch nulls only that field
without affecting other entries. If an object has duplicate keys, the last value is used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.columns import non_empty, with_computed_once
from barlake.functions.times import day_of
from barlake.operators.bars import normalize_timestamp
from barlake.operators.fields import EXTRA_FIELDS
from barlake.operators.skew import deduplicate, get_latest_per_key
from barlake.schemas import ASSET_KEY, MEASURE_COLUMNS, RESPONSE_ORDER
from barlake.session import repartition_if_few_files

# Error messages for unusable responses, in the order the checks run.
REQUEST_FAILED = "API request failed"
ERROR_IN_BODY = "API result contains error"
INVALID_FORMAT = "Invalid API response format"
NO_PRICE_DATA = "No price data found in API response"

# API field names of a price entry. MEASURE_FIELDS must match the order of MEASURE_COLUMNS.
TIME_FIELDS = ["date", "timestamp"]
MEASURE_FIELDS = [
    "open",
    "high",
    "low",
    "close",
    "volume",
    "volumeNotional",
    "tradesDone",
]
KNOWN_FIELDS = [*TIME_FIELDS, *MEASURE_FIELDS]

ENTRY_SCHEMA = """
    date string, timestamp string, open double, high double, low double, close double,
    volume double, volumeNotional double, tradesDone variant"""

# Spark's JSON parser accepts this non-standard syntax by default.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end of the response body"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+'


def request_failed() -> Column:
    """Return whether a request failed with a connection or HTTP error. Never null."""
    return F.col("status_code").isNull() | (F.col("status_code") >= 400)


def _parse_body(data_type: str, sentinel_json: str) -> Column:
    """Parse a body into an array or map of raw JSON strings; null if malformed or another type.

    The parser stops after one value, so a sentinel is appended to detect trailing content.
    """
    wrapped = F.concat(F.lit("["), "body", F.lit(f",{sentinel_json}]"))
    parsed = F.array(F.from_json(wrapped, f"array<{data_type}>", _STRICT_JSON_OPTIONS))

    def unwrap_if_valid(pair: Column) -> Column:
        is_valid = (F.array_size(pair) == 2) & F.get(pair, 1).cast("string").contains(
            _END_SENTINEL
        )
        return F.when(is_valid, F.get(pair, 0))

    return F.get(F.transform(parsed, unwrap_if_valid), 0)


def _with_envelope(responses: DataFrame) -> DataFrame:
    """Add the ``envelopes`` count, and the first ``_envelope`` as raw JSON if it is an object."""
    parsed = with_computed_once(
        responses, _texts=_parse_body("array<string>", f'["{_END_SENTINEL}"]')
    )
    first_envelope = F.when(F.col("body").rlike(r"\A\s*\[\s*\{"), F.get("_texts", 0))
    return parsed.withColumns(
        {"envelopes": F.array_size("_texts"), "_envelope": first_envelope}
    )


def _extract_raw_entries() -> Column:
    return F.from_json("_envelope", "priceData array<string>", _STRICT_JSON_OPTIONS)[
        "priceData"
    ]


def _text(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def _parse_integer(value: Column) -> Column:
    """Cast a variant to long if it holds a whole number, and return null otherwise.

    Strings keep their quotes when serialized to JSON, so only numbers pass the cast to double.
    """
    return F.when(F.to_json(value).try_cast("double") % 1 == 0, value.try_cast("long"))


def _parse_entry_fields(entry: Column, excluded_fields: Sequence[str] = ()) -> Column:
    """Parse an entry into a map, with strings unquoted and other values as compact JSON."""
    fields = F.from_json(entry, "map<string, string>", _STRICT_JSON_OPTIONS)
    reversed_pairs = F.reverse(
        F.filter(F.map_entries(fields), lambda pair: ~pair.key.isin(*excluded_fields))
    )

    def deduplicate_keys(pairs: Column) -> Column:
        return F.filter(
            pairs, lambda pair, index: F.array_position(pairs.key, pair.key) > index
        )

    return F.map_from_entries(
        F.get(F.transform(F.array(reversed_pairs), deduplicate_keys), 0)
    )


def _validate_responses(responses: DataFrame) -> DataFrame:
    """Parse responses, count their ``envelopes`` and ``entries``, and add any ``error``."""
    body_fields = _parse_body("map<string, string>", f'{{"{_END_SENTINEL}":""}}')
    has_error = F.col("body").rlike(r"\A\s*\{") & F.map_contains_key(
        body_fields, "error"
    )
    api_error = F.when(
        has_error, F.from_json("body", "error variant", _STRICT_JSON_OPTIONS)
    )
    parsed_columns = {"_entries": _extract_raw_entries(), "_reported": api_error}
    parsed = with_computed_once(_with_envelope(responses), **parsed_columns)
    error = (
        F.when(request_failed(), REQUEST_FAILED)
        .when(F.col("_reported").isNotNull(), ERROR_IN_BODY)
        .when(F.zeroifnull("envelopes") == 0, INVALID_FORMAT)
        .when(F.zeroifnull("entries") == 0, NO_PRICE_DATA)
    )
    with_counts = parsed.withColumn("entries", F.array_size("_entries"))
    return with_counts.withColumns(
        {"error": error, "detail": _text(F.col("_reported.error"))}
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Classify each response as usable or not, with the reason and any API error message.

    Deduplication runs after classification to avoid shuffling response bodies.
    """
    is_usable = F.col("error").isNull()
    classified = _validate_responses(responses).select(
        "request_id",
        is_usable.alias("usable"),
        "error",
        "detail",
        F.when(is_usable, F.col("entries")).otherwise(0).cast("long").alias("entries"),
        F.when(is_usable, F.col("envelopes") - 1)
        .otherwise(0)
        .alias("ignored_envelopes"),
    )
    return classified.distinct()


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Return one row per price entry, and one row with a null ``pos`` per unusable response.

    Each row has either a ``ts`` or an ``error``. The optional ``detail`` holds the API error
    message or the unparseable timestamp. The asset key comes from the request, never the payload.
    ``is_empty`` flags responses that are unusable only because they contain no data, and
    ``extra_fields`` maps an entry's unknown fields to their string values. Duplicate responses
    produce duplicate rows.
    """
    detail_columns = (
        ["detail", "fetch_error"] if "fetch_error" in responses.columns else ["detail"]
    )
    error = F.col("error")
    is_empty = (error == NO_PRICE_DATA) | (
        (error == INVALID_FORMAT) & (F.col("envelopes") == 0)
    )
    validated = _validate_responses(responses).select(
        "request_id",
        *ASSET_KEY,
        error.alias("_response_error"),
        F.coalesce(*detail_columns).alias("detail"),
        is_empty.eqNullSafe(True).alias("is_empty"),
        F.when(error.isNull(), F.col("_entries")).alias("_entries"),
    )
    entry = F.col("_entry")
    *double_measures, trade_count = (entry[field] for field in MEASURE_FIELDS)
    raw_entries = validated.select(
        "*", F.posexplode_outer("_entries").alias("pos", "_text")
    )
    entries = with_computed_once(
        raw_entries, _entry=F.from_json("_text", ENTRY_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    records = entries.withColumns(
        {
            "pos": F.col("pos").cast("long"),
            "date_text": entry["date"],
            "timestamp_text": entry["timestamp"],
            **dict(
                zip(MEASURE_COLUMNS, [*double_measures, _parse_integer(trade_count)])
            ),
        }
    )
    raw_timestamp = F.coalesce(non_empty("date_text"), non_empty("timestamp_text"))
    # Re-parse an entry for extra fields only if it has more commas than its known fields need.
    known_field_count = F.expr(
        " + ".join(f"int(_entry.{name} IS NOT NULL)" for name in KNOWN_FIELDS)
    )
    comma_count = F.octet_length("_text") - F.octet_length(
        F.replace("_text", F.lit(","))
    )
    extra_fields = F.when(
        comma_count >= known_field_count,
        _parse_entry_fields(F.col("_text"), [*KNOWN_FIELDS, *ASSET_KEY]),
    )
    return normalize_timestamp(records).select(
        *RESPONSE_ORDER,
        *ASSET_KEY,
        "ts",
        *MEASURE_COLUMNS,
        F.coalesce("_response_error", "error").alias("error"),
        F.when(F.col("ts").isNull(), F.coalesce("detail", raw_timestamp)).alias(
            "detail"
        ),
        "is_empty",
        extra_fields.alias(EXTRA_FIELDS),
    )


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by ``request_id`` and repartition if needed for parallel parsing."""
    return repartition_if_few_files(deduplicate(responses, ["request_id"]))


def explode_bars(responses: DataFrame) -> DataFrame:
    """Explode usable responses into one typed row per entry; ``ts`` is null if unparseable."""
    entries = flatten_responses(_deduplicate_responses(responses))
    return entries.filter(F.isnotnull("pos")).select(
        *RESPONSE_ORDER, *ASSET_KEY, "ts", *MEASURE_COLUMNS
    )


def profile_entry_fields(responses: DataFrame) -> DataFrame:
    """Count price entries and responses by fetch month, field name and JSON type."""
    # Blank out string values but keep keys, so a value's first character identifies its type.
    blanked_entry = F.regexp_replace(
        "entry", rf'({_JSON_STRING_PATTERN}"\s*:)|{_JSON_STRING_PATTERN}(")', "$1$2$2"
    )
    fields = (
        _with_envelope(_deduplicate_responses(responses).filter(~request_failed()))
        .select(
            "request_id", "fetched_at", F.explode(_extract_raw_entries()).alias("entry")
        )
        .select(
            "request_id",
            "fetched_at",
            F.explode(_parse_entry_fields(blanked_entry)).alias("field", "value"),
        )
    )
    first_char = F.substring("value", 1, 1)
    json_type = F.when(F.isnull("value"), "null")
    for type_name, prefixes in {
        "string": [""],
        "boolean": "tf",
        "array": "[",
        "object": "{",
    }.items():
        json_type = json_type.when(first_char.isin(*prefixes), type_name)
    return (
        fields.withColumn("json_type", json_type.otherwise("number"))
        .groupBy("request_id", "fetched_at", "field", "json_type")
        .count()
        .groupBy(
            F.trunc(day_of("fetched_at"), "month").alias("fetch_month"),
            "field",
            "json_type",
        )
        .agg(
            F.sum("count").alias("entries"),
            F.count_distinct("request_id").alias("responses"),
        )
        .withColumn("known", F.col("field").isin(KNOWN_FIELDS))
    )


def extract_asset_currencies(responses: DataFrame) -> DataFrame:
    """Return each asset's ``base`` and ``quote`` currency from its latest response with both."""
    currency_pair = F.from_json(
        "_envelope", "baseCurrency variant, quoteCurrency variant", _STRICT_JSON_OPTIONS
    )
    currencies = with_computed_once(
        _with_envelope(responses), _pair=currency_pair
    ).select(
        "request_id",
        *ASSET_KEY,
        _text(F.col("_pair.baseCurrency")).alias("base"),
        _text(F.col("_pair.quoteCurrency")).alias("quote"),
    )
    return get_latest_per_key(currencies.dropna(), ASSET_KEY, ["request_id"]).drop(
        "request_id"
    )
