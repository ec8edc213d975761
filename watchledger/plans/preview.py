"""Preview the logs after the first steps of a run, for reports that commit nothing."""

from __future__ import annotations

from dataclasses import replace

from watchledger import schemas
from watchledger.operators.skew import materialize_for_reuse
from watchledger.plans import steps
from watchledger.plans.setup import init_missing_tables
from watchledger.reconcile.history import parse_and_materialize
from watchledger.reconcile.logs import Logs
from watchledger.scratch import materialize, materialize_all
from watchledger.sources.pages import limit_pages


def preview_load(logs: Logs) -> Logs:
    """Add the new plays from the landed pages. As in a run, missing store tables count as empty."""
    tables = replace(
        logs.tables, files={**logs.tables.files, **init_missing_tables(logs.tables)}
    )
    logs, table_names = replace(logs, tables=tables), schemas.HISTORY_TABLES.values()
    elements = parse_and_materialize(
        limit_pages(logs["history_pages"], logs.settings.page_cap)
    )
    appended = steps.ingest_history(logs, elements).append
    new_dfs = materialize_all(
        *(steps.conform_to_schema(name, appended[name]) for name in table_names)
    )
    stored_dfs = (steps.conform_to_schema(name, logs[name]) for name in table_names)
    return logs.supposing(
        **{
            name: stored_df.union(new_df)
            for name, stored_df, new_df in zip(table_names, stored_dfs, new_dfs)
        }
    )


def preview_staging(logs: Logs, *extra_cols: str) -> Logs:
    """Stage the new views, keeping only the columns that pairing needs plus ``extra_cols``."""
    selected_cols = ["id", "account_id", "guid", "viewed_at", *extra_cols]
    new_views = materialize_for_reuse(logs.unstaged_views.select(selected_cols))
    return logs.supposing(
        staged_views=logs["staged_views"].select(selected_cols).union(new_views)
    )


def preview_staging_and_pairing(logs: Logs) -> Logs:
    logs = preview_staging(logs)
    return logs.with_pairs(materialize(logs.new_pairs()))
