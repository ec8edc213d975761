"""Command-line interface: ``python -m watchledger --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from zoneinfo import ZoneInfo

from watchledger.functions import times
from watchledger.jobs.lists import ingest_list
from watchledger.jobs.repair import reinstate_views
from watchledger.jobs.setup import land_database_tables
from watchledger.plans import handover, maintenance
from watchledger.plans.incremental import IncrementalRun
from watchledger.plans.link_index import LinkIndex
from watchledger.plans.setup import CatalogStore, open_store
from watchledger.plans.sync import Locations, SyncRun, reconcile
from watchledger.registry import discover_entry_points
from watchledger.scratch import scratch_scope
from watchledger.session import build_session
from watchledger.settings import DEFAULT_SETTINGS, Settings
from watchledger.sources.databases import JdbcTable, SqliteTable
from watchledger.sources.pages import land_raw_pages
from watchledger.sources.store import Store, open_tables

_FLAG_HELP = {
    "heal_ledger": "first release the pairs that have gone bad",
    "hold_unsafe_deletions": "delete a view only if its history has arrived whole",
    "undo_early_deletions": "bring back the views that were deleted before their play came in",
    "skip_futile_actions": "rework no account only to queue again an action that cannot pair",
    "ignore_accents": "let external ids link that differ only in accents",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(options)


def _list_jobs(options: argparse.Namespace) -> None:
    """List the jobs and reports that can be run by name."""
    for name, job in sorted(discover_entry_points().items()):
        print(f"{name:32}{job.__doc__.splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    """Run one job or report on a folder of tables or a store."""
    spark = build_session()
    settings = replace(_build_settings(options), output=options.output)
    with scratch_scope(spark):
        result = discover_entry_points()[options.name](
            spark, options.location, settings
        )
        if options.result:
            result.write.parquet(options.result)
        else:
            result.show(truncate=60)


def _sync(options: argparse.Namespace) -> None:
    """Run a sync end to end, or resume the interrupted run with the same --run-time."""
    settings = _build_settings(options)
    locations = Locations(
        options.store, options.pages, options.server, options.database
    )
    print(f"run time: {settings.run_time.isoformat()}")
    run_cls = IncrementalRun if options.incremental else SyncRun
    run_log = reconcile(build_session(), locations, settings, run_cls)["run_log"]
    run_log.filter(f"run_time = {times.timestamp_literal(settings.run_time)}").sort(
        "pass_no", "counter"
    ).show()


def _ingest_list(options: argparse.Namespace) -> None:
    """Ingest one of the tracker's named lists, such as watched, from its landing zone."""
    store = open_store(build_session(), options.store)
    entries = ingest_list(store, options.zone, options.name, _build_settings(options))
    print(f"{options.name}: {entries.count()} entries")


def _index_links(options: argparse.Namespace) -> None:
    """Create or refresh the bucketed tables view_links and play_links in a store's database."""
    store = CatalogStore(build_session(), options.store, options.database)
    store.ensure_tables(options.time_zone, options.ignore_accents)
    LinkIndex(store, _build_settings(options)).refresh(options.buckets)


def _reinstate(options: argparse.Namespace) -> None:
    """Restore deleted views whose matching play has since been ingested."""
    reinstated = reinstate_views(
        open_store(build_session(), options.store), _build_settings(options)
    )
    print(f"reinstated: {reinstated.count()}")


def _export_run_changes(options: argparse.Namespace) -> None:
    """Export the changes of a completed run (default: the latest) to exports/run_changes."""
    store = Store(build_session(), options.store)
    run_time = (
        options.run_time
        or store.tables["run_log"].selectExpr("max(run_time)").first()[0]
    )
    for name, changes in handover.export_changes(store, run_time).items():
        print(f"{name}: {changes.count()} changes")


def _land_responses(options: argparse.Namespace) -> None:
    """Append new responses from a downloader's folder of journals or pages to a landing zone."""
    land_raw_pages(build_session(), options.source, options.target)


def _land_database(options: argparse.Namespace) -> None:
    """Copy tables into a store from SQLite files or a JDBC URL."""
    source_cls = JdbcTable if options.source.startswith("jdbc:") else SqliteTable
    sources = {
        name: source_cls(options.source, source_name, renamed=dict(options.columns))
        for name, source_name in options.tables
    }
    land_database_tables(
        build_session(), sources, Settings(output=options.target)
    ).show()


def _parse_table_mapping(text: str) -> tuple[str, str]:
    target_name, _, source_name = text.partition("=")
    return target_name, source_name or target_name


def _copy_server(options: argparse.Namespace) -> None:
    """Copy the servers' log and summary tables into a store, for backup or restore."""
    spark = build_session()
    source = open_tables(spark, options.source)
    copied_tables = maintenance.copy_server_tables(
        source, open_store(spark, options.target)
    )
    maintenance.verify_restored(source, copied_tables)


def _compact(options: argparse.Namespace) -> None:
    """Compact a store's tables that are fragmented across many folders."""
    store = open_store(build_session(), options.store)
    fragmented = maintenance.find_fragmented_tables(store, options.max_folders)
    maintenance.compact(store, fragmented)
    print(f"compacted: {', '.join(fragmented) or 'nothing'}")


def _list_unused_folders(options: argparse.Namespace) -> None:
    """List the folders that a store's latest versions do not reference. Nothing is deleted."""
    for folder in maintenance.find_unreferenced_folders(
        Store(build_session(), options.store), options.keep
    ):
        print(folder)


def _build_settings(options: argparse.Namespace) -> Settings:
    settings = Settings(
        tuple(options.sections),
        tuple(options.types),
        options.time_zone,
        options.page_cap,
        account_buckets=options.account_buckets,
        **{name: getattr(options, name) for name in _FLAG_HELP},
    )
    now = datetime.now(ZoneInfo(settings.time_zone)).replace(tzinfo=None, microsecond=0)
    return replace(settings, run_time=options.run_time or now)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--sections", type=int, nargs="+", default=DEFAULT_SETTINGS.sections
    )
    common.add_argument(
        "--types", type=int, nargs="+", default=DEFAULT_SETTINGS.metadata_types
    )
    common.add_argument(
        "--time-zone",
        default=DEFAULT_SETTINGS.time_zone,
        help="zone of the servers' clocks",
    )
    common.add_argument(
        "--page-cap", type=int, help="pages read per download; 0 for all"
    )
    common.add_argument(
        "--run-time", type=datetime.fromisoformat, help="local time; default: now"
    )
    common.add_argument(
        "--account-buckets", type=int, help="parts of an incremental store"
    )
    for name, help_text in _FLAG_HELP.items():
        common.add_argument(
            f"--{name.replace('_', '-')}", action="store_true", help=help_text
        )

    parser = argparse.ArgumentParser(
        "watchledger", description="Reconcile watch logs on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_jobs)

    run_parser = add_command("run", _run_job, common)
    run_parser.add_argument("name", choices=discover_entry_points(), metavar="name")
    run_parser.add_argument(
        "location", help="a folder of NAME.parquet tables, or a store"
    )
    run_parser.add_argument("--output", help="the store that a writing job commits to")
    run_parser.add_argument(
        "--result", help="a new folder for the result; default: print its first rows"
    )

    sync_parser = add_command("sync", _sync, common)
    sync_parser.add_argument("--store", required=True, help="created on first use")
    sync_parser.add_argument("--pages", required=True, help="the landed history pages")
    sync_parser.add_argument(
        "--server", help="a folder with a fresh snapshot of the servers' tables"
    )
    sync_parser.add_argument(
        "--database", help="a catalog database to show the store's tables in"
    )
    sync_parser.add_argument(
        "--incremental", action="store_true", help="rework only accounts with work"
    )

    ingest_list_parser = add_command("ingest-list", _ingest_list, common)
    for argument in ("name", "zone", "store"):
        ingest_list_parser.add_argument(argument)

    index_parser = add_command("index-links", _index_links, common)
    index_parser.add_argument("store")
    index_parser.add_argument("database")
    index_parser.add_argument(
        "--buckets", type=int, help="default: the number of shuffle partitions"
    )

    add_command("reinstate", _reinstate, common).add_argument("store")

    export_parser = add_command("hand-over", _export_run_changes)
    export_parser.add_argument("store")
    export_parser.add_argument("--run-time", type=datetime.fromisoformat)

    for name, handler in (("land", _land_responses), ("copy-server", _copy_server)):
        transfer_parser = add_command(name, handler)
        transfer_parser.add_argument("source")
        transfer_parser.add_argument("target")

    database_parser = add_command("land-database", _land_database)
    database_parser.add_argument("source")
    database_parser.add_argument("target")
    mapping_kwargs = {
        "type": _parse_table_mapping,
        "nargs": "+",
        "metavar": "NAME[=THEIRS]",
    }
    database_parser.add_argument("--tables", required=True, **mapping_kwargs)
    database_parser.add_argument(
        "--columns", default=[], help="columns with other names there", **mapping_kwargs
    )

    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument("store")
    compact_parser.add_argument("--max-folders", type=int, default=16)

    unused_parser = add_command("unused", _list_unused_folders)
    unused_parser.add_argument("store")
    unused_parser.add_argument(
        "--keep", type=int, default=7, help="versions that must stay readable"
    )
    return parser
