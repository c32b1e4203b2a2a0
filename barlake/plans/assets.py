"""Asset registry jobs. Each overwrites the full table, so a failure leaves no partial update."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from barlake.operators import registry as operators
from barlake.session import materialize
from barlake.sources.tables import KeyedTable


class SyncResult(NamedTuple):
    """The registry's ``assets`` with the action taken on each, and any sync ``errors``."""

    assets: DataFrame
    errors: DataFrame


def _save_registry(registry: KeyedTable, df: DataFrame) -> DataFrame:
    registry.replace(df)
    return df


def register_assets(
    registry: KeyedTable, assets_df: DataFrame, now: datetime
) -> DataFrame:
    """Insert unregistered assets and return the registry with an ``inserted`` flag."""
    return _save_registry(
        registry, operators.register_assets(registry.read(), assets_df, now)
    )


def deactivate_assets(
    registry: KeyedTable, assets_df: DataFrame, now: datetime
) -> DataFrame:
    """Soft-delete assets to stop collection and return the registry with a ``matched`` flag."""
    return _save_registry(
        registry, operators.set_active(registry.read(), assets_df, False, now)
    )


def reactivate_assets(
    registry: KeyedTable, assets_df: DataFrame, now: datetime
) -> DataFrame:
    """Resume collection of registered assets and return the registry with a ``matched`` flag."""
    return _save_registry(
        registry, operators.set_active(registry.read(), assets_df, True, now)
    )


def sync_assets(
    registry: KeyedTable,
    config_df: DataFrame,
    now: datetime,
    remove_orphans: bool = False,
) -> SyncResult:
    """Synchronize the registry with the configured asset list."""
    synced_df = _save_registry(
        registry, operators.sync_assets(registry.read(), config_df, now, remove_orphans)
    )
    return SyncResult(synced_df, operators.get_sync_errors(synced_df, config_df))


def apply_commands(registry: KeyedTable, commands_df: DataFrame) -> DataFrame:
    """Apply register, deactivate and reactivate commands in order and return their outcomes."""
    current_df = registry.read()
    outcomes_df = materialize(operators.replay_commands(current_df, commands_df))
    registry.replace(operators.apply_command_outcomes(current_df, outcomes_df))
    return outcomes_df
