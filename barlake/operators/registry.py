"""The registry of monitored assets, and the manually maintained config it is synced from.

Assets are only ever soft-deleted: one that is no longer needed is marked inactive.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.dates import is_valid_date
from barlake.functions.times import utc_literal
from barlake.operators import skew
from barlake.schemas import ASSET_KEY, conform_to_schema

DEFAULT_FETCH_FREQUENCY_HOURS = 24

INCOMPLETE_ENTRY = "Entry lacks a ticker or an exchange"
HARD_DELETE_UNSUPPORTED = "Hard delete not implemented for %s (%s)"

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def is_active() -> Column:
    """Return whether a registry row is active, treating a null flag as false."""
    return F.col("is_active").eqNullSafe(True)


def frequency_hours() -> Column:
    """Return an asset's fetch frequency in hours, or the default if it is null."""
    return F.coalesce("fetch_frequency_hours", F.lit(DEFAULT_FETCH_FREQUENCY_HOURS))


def get_active_assets(registry: DataFrame) -> DataFrame:
    """Return the ticker and exchange of each active asset."""
    return registry.filter("is_active").select(*ASSET_KEY)


def get_distinct_assets(df: DataFrame) -> DataFrame:
    """Return the distinct asset keys, dropping rows with a null ticker or exchange."""
    return df.select(*ASSET_KEY).dropna().distinct()


def list_assets(registry: DataFrame) -> DataFrame:
    """Return every asset with a ``list_index`` ordered by ticker, then exchange."""
    assets = registry.select(*ASSET_KEY, is_active().alias("is_active"), "created_at")
    return skew.with_global_index(assets, ASSET_KEY, "list_index").select(
        "list_index", *assets.columns
    )


def _apply_insert_defaults(
    df: DataFrame, is_inserted: Column, inserted_at: Column
) -> DataFrame:
    """Set the default values for a new asset on rows where ``is_inserted`` is true."""
    defaults = {
        "is_active": F.lit(True),
        "fetch_frequency_hours": F.lit(DEFAULT_FETCH_FREQUENCY_HOURS),
        "created_at": inserted_at,
        "updated_at": inserted_at,
    }
    return df.withColumns(
        {
            name: F.when(is_inserted, value).otherwise(F.col(name))
            for name, value in defaults.items()
        }
    )


def _set_active_where(
    df: DataFrame, condition: Column, active: Column, updated_at: Column
) -> DataFrame:
    return df.withColumns(
        {
            "is_active": F.when(condition, active).otherwise(F.col("is_active")),
            "updated_at": F.when(condition, updated_at).otherwise(F.col("updated_at")),
        }
    )


def _mark_registered(registry: DataFrame) -> DataFrame:
    return conform_to_schema(registry, schemas.REGISTRY).withColumn(
        "_known", F.lit(True)
    )


def register_assets(registry: DataFrame, assets: DataFrame, now: datetime) -> DataFrame:
    """Add missing assets to the registry, flagged as ``inserted``. Existing rows are unchanged."""
    merged = _mark_registered(registry).join(
        get_distinct_assets(assets), ASSET_KEY, "full"
    )
    merged = merged.withColumn("inserted", F.col("_known").isNull()).drop("_known")
    return _apply_insert_defaults(merged, F.col("inserted"), utc_literal(now))


def set_active(
    registry: DataFrame, assets: DataFrame, active: bool, now: datetime
) -> DataFrame:
    """Set ``is_active`` for the given assets in the registry, without inserting any rows.

    ``matched`` flags the rows found in ``assets``, even if ``is_active`` already had that value.
    """
    target_assets = get_distinct_assets(assets).withColumn("matched", F.lit(True))
    joined = (
        conform_to_schema(registry, schemas.REGISTRY)
        .join(target_assets, ASSET_KEY, "left")
        .fillna({"matched": False})
    )
    return _set_active_where(joined, F.col("matched"), F.lit(active), utc_literal(now))


def sync_assets(
    registry: DataFrame, config: DataFrame, now: datetime, remove_orphans: bool = False
) -> DataFrame:
    """Sync the registry so exactly the configured assets are active, adding each row's ``action``.

    A hard delete would orphan the asset's files, so with ``remove_orphans`` an unconfigured asset
    stays active and its action is ``error``.
    """
    configured_assets = get_distinct_assets(config).withColumn("_wanted", F.lit(True))
    is_configured = F.col("_wanted").isNotNull()
    merged = _mark_registered(registry).join(configured_assets, ASSET_KEY, "full")
    merged = merged.withColumn(
        "action",
        F.when(F.col("_known").isNull(), "added")
        .when(is_configured & ~is_active(), "reactivated")
        .when(
            ~is_configured & is_active(), "error" if remove_orphans else "deactivated"
        )
        .otherwise("unchanged"),
    )
    action = F.col("action")
    merged = _apply_insert_defaults(merged, action == "added", utc_literal(now))
    merged = _set_active_where(
        merged,
        action.isin("reactivated", "deactivated"),
        is_configured,
        utc_literal(now),
    )
    return merged.drop("_known", "_wanted")


def get_sync_errors(synced_registry: DataFrame, config: DataFrame) -> DataFrame:
    """Return the errors from a sync: incomplete config entries and rejected hard deletes."""
    incomplete_entries = config.filter(
        F.isnull("ticker") | F.isnull("exchange")
    ).select("pos", *ASSET_KEY, F.lit(INCOMPLETE_ENTRY).alias("error"))
    rejected_deletes = synced_registry.filter(F.col("action") == "error").select(
        *ASSET_KEY, F.format_string(HARD_DELETE_UNSUPPORTED, *ASSET_KEY).alias("error")
    )
    return incomplete_entries.unionByName(rejected_deletes, allowMissingColumns=True)


def find_orphan_assets(registry: DataFrame, config: DataFrame) -> DataFrame:
    """Return the active assets that are no longer configured."""
    return get_active_assets(registry).join(
        get_distinct_assets(config), ASSET_KEY, "left_anti"
    )


def configured_assets(config: DataFrame) -> DataFrame:
    """Index the config entries and flag missing keys, duplicates and invalid start dates."""
    entries = skew.with_global_index(
        conform_to_schema(config, schemas.ASSET_CONFIG), ["pos"], "list_index"
    )
    first_positions = entries.groupBy(*ASSET_KEY).agg(F.min("pos").alias("first_pos"))
    return skew.salted_join(
        entries, first_positions, ASSET_KEY, ["pos"], "left"
    ).select(
        "pos",
        "list_index",
        *ASSET_KEY,
        "start_date",
        (F.col("ticker").isNotNull() & F.col("exchange").isNotNull()).alias("complete"),
        (F.col("pos") > F.col("first_pos")).eqNullSafe(True).alias("repeated"),
        is_valid_date(F.col("start_date")).alias("valid_start"),
    )


def get_first_config_per_ticker(lookups: DataFrame, config: DataFrame) -> DataFrame:
    """Return the first config entry, on any exchange, for each distinct ticker in ``lookups``."""
    first_entry = F.min(F.struct("pos", "exchange", "start_date")).alias("entry")
    first_entries = config.groupBy("ticker").agg(first_entry)
    joined = lookups.select("ticker").distinct().join(first_entries, "ticker", "left")
    return joined.select("ticker", F.col("entry").isNotNull().alias("found"), "entry.*")


def replay_commands(
    registry: DataFrame, commands: DataFrame, hot_rows: int = skew.HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Replay a command log, returning each command's ``outcome`` and resulting ``is_active``."""
    command = F.col("command")
    is_register = command == "register"
    is_valid = (
        F.col("ticker").isNotNull()
        & F.col("exchange").isNotNull()
        & command.isin("register", "deactivate", "reactivate").eqNullSafe(True)
    )
    # An asset's registry row has a null command_seq, so it sorts before the asset's commands.
    is_registry_row = F.col("command_seq").isNull()
    events = commands.filter(is_valid).unionByName(
        registry.select(*ASSET_KEY, "is_active"), allowMissingColumns=True
    )

    def replay_events(df: DataFrame, asset_groups: skew.OrderedGroups) -> DataFrame:
        df = asset_groups.before(
            df, _present=skew.running_max(is_registry_row | is_register)
        )
        is_registered = F.col("_present").eqNullSafe(True)
        active_update = (
            F.when(is_registry_row, F.col("is_active"))
            .when(is_register & ~is_registered, True)
            .when(~is_register & is_registered, command == "reactivate")
        )
        df = asset_groups.before(df, _flag=skew.nearest_non_null(active_update))
        outcome = (
            F.when(is_register & is_registered, "ignored")
            .when(is_register, "inserted")
            .when(is_registered, "matched")
            .otherwise("not_found")
        )
        df = df.withColumns(
            {"outcome": outcome, "is_active": F.coalesce(active_update, "_flag")}
        )
        return df.filter(~is_registry_row).drop("_present", "_flag")

    applied = skew.scan_groups(
        events, ASSET_KEY, ["command_seq"], replay_events, hot_rows
    )
    rejected = (
        commands.filter(~is_valid).distinct().withColumn("outcome", F.lit("rejected"))
    )
    return applied.unionByName(rejected, allowMissingColumns=True)


def apply_command_outcomes(registry: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Apply the outcomes from :func:`replay_commands` to the registry."""
    outcome = F.col("outcome")
    changes = (
        outcomes.filter(outcome.isin("inserted", "matched"))
        .groupBy(*ASSET_KEY)
        .agg(
            F.max(F.when(outcome == "inserted", F.col("issued_at"))).alias(
                "inserted_at"
            ),
            F.max_by("issued_at", "command_seq").alias("changed_at"),
            F.max_by("is_active", "command_seq").alias("flag"),
        )
    )
    merged = _mark_registered(registry).join(changes, ASSET_KEY, "full")
    merged = _apply_insert_defaults(
        merged, F.col("_known").isNull(), F.col("inserted_at")
    )
    merged = _set_active_where(
        merged, F.col("flag").isNotNull(), F.col("flag"), F.col("changed_at")
    )
    return conform_to_schema(merged, schemas.REGISTRY)


def _normalized_name_columns() -> dict[str, Column]:
    """Return the asset key columns with ASCII letters lowercased and spaces and slashes removed."""
    return {
        f"folded_{name}": F.translate(name, _ASCII_UPPER + " /", _ASCII_UPPER.lower())
        for name in ASSET_KEY
    }


def resolve_canonical_names(
    registry: DataFrame, seniority: str = "created_at"
) -> DataFrame:
    """Map assets that share a normalized key to their canonical asset, the ``survivor``.

    The survivor is the active asset with the lowest value in the ``seniority`` column, or the
    lowest overall if none is active.
    """
    normalized_columns = _normalized_name_columns()
    assets = registry.withColumns(normalized_columns)
    sort_key = F.struct(~is_active(), seniority, *ASSET_KEY)
    name_groups = assets.groupBy(*normalized_columns).agg(
        F.count("*").alias("spellings"),
        F.min_by(F.struct(*ASSET_KEY), sort_key).alias("survivor"),
    )
    duplicate_groups = name_groups.filter(F.col("spellings") > 1)
    return skew.salted_join(
        assets, duplicate_groups, list(normalized_columns), ASSET_KEY
    ).select(*ASSET_KEY, "survivor")


def similar_asset_names(registry: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find assets whose names differ only in ASCII case, spaces and slashes.

    Each asset comes with its number of ledger months and how many overlap with another spelling.
    """
    normalized_columns = _normalized_name_columns()
    normalized_key = list(normalized_columns)
    normalized_month_key = [*normalized_columns, "year", "month"]
    assets = registry.select(*ASSET_KEY).withColumns(normalized_columns)
    spelling_counts = assets.groupBy(*normalized_key).agg(
        F.count("*").cast("int").alias("spellings")
    )
    similar_assets = skew.salted_join(
        assets,
        spelling_counts.filter(F.col("spellings") > 1),
        normalized_key,
        ASSET_KEY,
    )

    months = ledger.select(*schemas.ASSET_MONTH_KEY).join(assets, ASSET_KEY)
    assets_per_month = months.groupBy(*normalized_month_key).agg(
        F.count("*").alias("holders")
    )
    month_counts = (
        skew.salted_join(months, assets_per_month, normalized_month_key, ASSET_KEY)
        .groupBy(*ASSET_KEY)
        .agg(
            F.count("*").alias("ledger_months"),
            F.count_if(F.col("holders") > 1).alias("shared_months"),
        )
    )
    return similar_assets.join(month_counts, ASSET_KEY, "left").fillna(
        0, ["ledger_months", "shared_months"]
    )
