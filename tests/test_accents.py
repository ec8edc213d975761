"""Test accent-insensitive matching of external ids. All ids here are synthetic."""

import unicodedata

import pytest

from tests.helpers import (
    account,
    assert_same_rows,
    connect_duckdb,
    episode,
    guid,
    item,
    local,
    movie,
    values,
    view,
    write_tables,
)
from watchledger.functions.guids import normalize_id
from watchledger.jobs.pairing import pair_views_with_plays
from watchledger.plain_sql import build_plain_sql
from watchledger.plans.link_index import LinkIndex
from watchledger.plans.setup import CatalogStore
from watchledger.reports.coverage import missing_plays
from watchledger.reports.linking import link_candidates, links_by_spelling
from watchledger.schemas import STORE_TABLES
from watchledger.settings import Settings
from watchledger.sources.store import ChangeSet, open_tables

IGNORE_ACCENTS_SETTINGS = Settings(ignore_accents=True)

VIEWS = [
    view(1, 30, guid=guid("imdb://amelie")),
    view(2, 30, guid=guid("imdb://LE\N{COMBINING ACUTE ACCENT}ON")),
    view(3, 30, guid=guid("thetvdb://strasse/1/1"), metadata_type=4),
    view(4, 30, guid=guid("imdb://TT4")),
    view(5, 30, guid=guid("imdb://tt5")),
    view(6, 30, guid=guid("imdb://amalie")),
]
EXPECTED_LINKS = [
    (1, 1, "amélie"),
    (2, 2, "léon"),
    (3, 3, "Straße"),
    (4, 4, "tt4"),
    (5, 5, "tt5"),
]


@pytest.fixture(scope="module")
def accented(tmp_path_factory):
    imdb_ids = {1: "amélie", 2: "léon", 4: "tt4", 5: "tt5", 7: "brød"}
    return write_tables(
        tmp_path_factory.mktemp("accented"),
        server_accounts=[account()],
        server_views=VIEWS,
        staged_views=VIEWS,
        history_movies=[movie(n, imdb=imdb) for n, imdb in imdb_ids.items()],
        history_episodes=[
            episode(3, show_tvdb="Straße"),
            episode(8, show_tvdb="élite"),
        ],
        ignored_shows=[{"account_id": 1, "tvdb": "Elite", "enabled": 1}],
        library_items=[
            item(1, guid("imdb://brød")),
            item(2, guid("imdb://brod")),
            item(
                3, guid("thetvdb://élite/1/1"), section_type="show", item_type="episode"
            ),
        ],
    )


def test_normalize_id_matches_unicode_collation(spark):
    latin = [*map(chr, range(0xC0, 0x180)), *map(chr, range(0x1EA0, 0x1EFA))]
    composed = [
        letter for letter in latin if len(unicodedata.normalize("NFD", letter)) > 1
    ]
    texts = [*composed, *(unicodedata.normalize("NFD", letter) for letter in composed)]
    texts += [
        *"abcdefghijklmnopqrstuvwxyzßæÆøØǿđħłœάαёе=/",
        "ss",
        "ae",
        "oe",
        "कु",
        "क",
        "",
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string").selectExpr(
        f"{normalize_id('text', True)} as plain",
        "dense_rank() over (order by collate(text, 'UNICODE_CI_AI')) as class",
    )
    normalized, collation_classes = zip(*set(values(df, "plain", "class")))
    assert len(normalized) == len(set(normalized)) == len(set(collation_classes)) < 40


def test_matching_is_accent_sensitive_unless_ignore_accents_is_set(spark, accented):
    def get_links(settings):
        candidates = link_candidates(spark, accented, settings).dropna(
            subset="history_id"
        )
        return values(candidates, "view_id", "history_id", "web_id")

    assert get_links(Settings()) == EXPECTED_LINKS[3:]
    assert get_links(IGNORE_ACCENTS_SETTINGS) == EXPECTED_LINKS
    assert values(pair_views_with_plays(spark, accented), "view_id") == [4, 5]
    assert values(missing_plays(spark, accented), "history_id") == [1, 2, 3, 7, 8]
    assert values(
        missing_plays(spark, accented, IGNORE_ACCENTS_SETTINGS), "primary_token"
    ) == ["imdb://brød?"]


def test_catalog_view_and_link_index_respect_ignore_accents(spark, accented, tmp_path):
    input_tables = open_tables(spark, accented)
    store = CatalogStore(spark, str(tmp_path), "accented")
    store.ensure_tables(IGNORE_ACCENTS_SETTINGS.time_zone, ignore_accents=True)
    store.commit(ChangeSet(append={name: input_tables[name] for name in STORE_TABLES}))
    index = LinkIndex(store, IGNORE_ACCENTS_SETTINGS)
    index.refresh(buckets=2)
    expected = link_candidates(spark, accented, IGNORE_ACCENTS_SETTINGS)
    assert_same_rows(spark.table("accented.candidates"), expected)
    assert_same_rows(index.candidates(), expected)
    assert not LinkIndex(store).is_current()


def test_counts_views_by_strictest_match_level(spark, accented):
    report = links_by_spelling(spark, accented)
    assert values(
        report, "agent", "spelling", "items", "view_count", "unpaired_views"
    ) == [
        ("imdb", "accents", 2, 2, 2),
        ("imdb", "case", 1, 1, 1),
        ("imdb", "no_play", 1, 1, 1),
        ("imdb", "same", 1, 1, 1),
        ("thetvdb", "accents", 1, 1, 1),
    ]
    assert_same_rows(
        report, connect_duckdb(accented).sql(build_plain_sql("links_by_spelling"))
    )
