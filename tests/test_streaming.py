"""Test that streams match batch results in any arrival order and tolerate replayed batches."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    movie,
    page,
    values,
    view,
    write_tables,
)
from watchledger import schemas
from watchledger.jobs.output import open_working_store
from watchledger.plain_sql import build_plain_sql
from watchledger.settings import Settings
from watchledger.sources.store import Store, open_tables
from watchledger.streaming.confirmations import start_confirmations
from watchledger.streaming.counters import read_batch_counters
from watchledger.streaming.pages import start_download_health, start_ingest
from watchledger.streaming.views import start_item_summaries, start_staging


class CrashAfterCommitStore(Store):
    """Store that fails the stream after committing, before Spark checkpoints the micro-batch."""

    def commit(self, change):
        super().commit(change)
        raise ConnectionError("the cluster went away")


@pytest.fixture
def feed(spark, awkward, tmp_path):
    """Stream tables in three random micro-batches, crashing and restarting after the second."""
    inputs = open_tables(spark, awkward)
    root = str(tmp_path / "store")

    def run_stream(start_query, *table_names):
        for batch_id in range(3):
            for name in table_names:
                df = inputs[name].selectExpr("*", "int(rand(7) * 3) as part")
                df.filter(f"part = {batch_id}").write.parquet(
                    str(tmp_path / name), mode="append"
                )
            streams = [
                spark.readStream.schema(inputs.files[name].schema).parquet(
                    str(tmp_path / name)
                )
                for name in table_names
            ]
            if batch_id == 1:
                with pytest.raises(Exception, match="the cluster went away"):
                    start_query(
                        *streams, CrashAfterCommitStore(spark, root)
                    ).awaitTermination()
            start_query(*streams, Store(spark, root)).awaitTermination()
        counters_df = read_batch_counters(Store(spark, root)).filter(
            "counter = 'rows_read'"
        )
        assert values(counters_df, "batch_id") == [0, 1, 2]
        assert sum(values(counters_df, "total")) == sum(
            inputs[name].count() for name in table_names
        )
        return open_tables(spark, root)

    return run_stream


@pytest.fixture
def expected(awkward):
    conn = connect_duckdb(awkward)
    return lambda name: conn.sql(build_plain_sql(name))


def test_staging(spark, awkward, tmp_path, feed, expected):
    before = open_working_store(
        spark, awkward, Settings(output=str(tmp_path / "store"))
    ).tables
    tables = feed(start_staging, "server_views")
    assert_same_rows(
        tables.appended_since(before, "staged_views"), expected("stream_stage_views")
    )


def test_item_summaries(feed, expected, tmp_path):
    assert_same_rows(
        feed(start_item_summaries, "server_views")["item_summaries"],
        expected("stream_item_summaries"),
    )
    assert list(tmp_path.rglob("*.changelog")), "the state is not in RocksDB"


def test_download_health(feed, expected):
    assert_same_rows(
        feed(start_download_health, "history_pages")["download_health"],
        expected("stream_download_health"),
    )


def test_ingest(feed, expected):
    tables = feed(start_ingest, "history_pages")
    expected_movies = expected("stream_ingest_history").filter("kind = 'movies'")
    common_columns = ("id", "account_id", "title", "watched_at")
    assert values(tables["history_movies"], *common_columns, "fetched_at") == values(
        expected_movies, *common_columns, "first_fetched_at"
    )
    assert_same_rows(
        tables["quarantine"].drop("body"), expected("quarantine_bad_pages")
    )


def test_confirmations(feed, expected):
    tables = feed(
        start_confirmations, "staged_views", "history_movies", "history_episodes"
    )
    expected_views = expected("stream_confirm_views")
    assert_same_rows(
        tables["confirmed_views"],
        expected_views.filter("confirmed").select("* EXCLUDE (confirmed)"),
    )
    assert values(tables["view_verdicts"].filter("not confirmed"), "view_id") == values(
        expected_views.filter("NOT confirmed"), "view_id"
    )


def count_shuffled_rows(node):
    """Return the total number of shuffle records written by an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    metric = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


HISTORICAL_IDS = range(1, 2000)


@pytest.mark.parametrize(
    ("start", "past", "batch"),
    [
        (start_staging, {"server_views": [view(n) for n in HISTORICAL_IDS]}, view(0)),
        (
            start_ingest,
            {"history_pages": [page(1, [{"id": n} for n in HISTORICAL_IDS])]},
            page(2, [{"id": 7}], fetched_at=datetime(2024, 1, 1)),
        ),
        (
            start_confirmations,
            {
                "staged_views": [view(n, n * 50_000) for n in HISTORICAL_IDS],
                "history_movies": [
                    movie(n, n * 50_000 + 9_000) for n in HISTORICAL_IDS
                ],
                "history_episodes": [],
            },
            view(0, 59_000),
        ),
    ],
    ids=["staging", "ingest", "confirmations"],
)
def test_single_row_batch_does_not_rewrite_or_shuffle_historical_data(
    spark, awkward, tmp_path, monkeypatch, start, past, batch
):
    settings = Settings(output=str(tmp_path / "store"))
    if start is start_staging:
        open_working_store(spark, awkward, settings)

    def run_batch(subdir, tables):
        write_tables(tmp_path / "in" / subdir, **tables)
        streams = (
            spark.readStream.schema(schemas.TABLES[name]).parquet(
                f"{tmp_path}/in/*/{name}.parquet"
            )
            for name in past
        )
        start(*streams, Store(spark, settings.output)).awaitTermination()

    run_batch("past", past)
    row_counts = []
    original_init = DataFrameWriter.__init__

    def spy_init(writer, df):
        row_counts.append(
            len(df.collect())
            + count_shuffled_rows(df._jdf.queryExecution().executedPlan())
        )
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    run_batch("batch", {next(iter(past)): [batch]})
    assert 0 < sum(row_counts) < 30
