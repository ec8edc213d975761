"""Select the server views in scope for a run and convert them to the staging schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from watchledger import schemas
from watchledger.operators.id_sets import exclude_ids
from watchledger.operators.skew import salted_join
from watchledger.settings import Settings

_TITLE_COLUMNS = ["grandparent_title", "parent_title", "title"]


def get_synced_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.filter("sync_enabled = 1").select("account_id")


def is_in_sections(settings: Settings) -> Column:
    return col("library_section_id").isin(*settings.sections)


def is_staged_type(settings: Settings) -> Column:
    return col("metadata_type").isin(*settings.metadata_types)


def managed_views(
    views: DataFrame, accounts: DataFrame, settings: Settings
) -> DataFrame:
    """Return views of synced accounts in the reconciled sections. Repairs delete unpaired ones."""
    return salted_join(
        views.filter(is_in_sections(settings)),
        get_synced_accounts(accounts),
        "account_id",
        "left_semi",
    )


def filter_scope(
    views: DataFrame, accounts: DataFrame, settings: Settings
) -> DataFrame:
    """Return the managed views whose metadata type is eligible for pairing."""
    return managed_views(views.filter(is_staged_type(settings)), accounts, settings)


def fill_null_titles(views: DataFrame) -> DataFrame:
    return views.fillna("", _TITLE_COLUMNS)


def build_staged_views(
    views: DataFrame, accounts: DataFrame, settings: Settings
) -> DataFrame:
    """Build the full staging table from the given server views."""
    in_scope = filter_scope(views, accounts, settings)
    return fill_null_titles(in_scope).selectExpr(
        *schemas.get_column_names("staged_views")
    )


def get_new_views(
    views: DataFrame, staged: DataFrame, accounts: DataFrame, settings: Settings
) -> DataFrame:
    """Return in-scope views not yet staged. Comparing id sets also catches late-arriving low ids."""
    return exclude_ids(build_staged_views(views, accounts, settings), staged, "id")
