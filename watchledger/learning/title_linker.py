"""Entity resolution from guids with no usable id to tracker movies.

Guids that link by id provide the training labels. Each match signal generates a candidate movie
for a guid, and a classifier scores the candidates on title, year, account and time. Signals pick
their best movie by aggregation, which avoids a join explosion when thousands of guids and movies
share a title. Misspelt titles are matched by title similarity to the account's nearest play in
time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from watchledger.functions import times
from watchledger.learning.logistic import fit_probability, train_test_split_sql
from watchledger.operators.keyed import first_per_key
from watchledger.operators.ordered import nearest_join
from watchledger.operators.skew import lookup
from watchledger.reconcile.logs import Logs
from watchledger.scratch import materialize, materialize_all
from watchledger.settings import DEFAULT_SETTINGS, MOVIE_TYPE, Settings

MATCH_SIGNALS = (
    "same_title",
    "same_name",
    "same_name_and_year",
    "own_play_of_name",
    "own_nearest_play",
)

FEATURES = (
    *MATCH_SIGNALS,
    "1 - try_divide(levenshtein(name, movie_name), greatest(length(name), length(movie_name)))",
    "name is null",
    "year = movie_year",
    "year != movie_year",
    "1 / log(3 + gap / 60)",
    "log(plays)",
)


def _normalize_title(title_col: str) -> str:
    """Return SQL that lowercases a title and keeps only letters and digits (null if none remain)."""
    return rf"nullif(regexp_replace(lower({title_col}), r'[^\p{{L}}\p{{N}}]+', ''), '')"


def _get_movie_guids(logs: Logs) -> DataFrame:
    """Return the first view of each movie guid, with the tracker movie it links to by id, if any."""
    views = logs.views.filter(
        f"metadata_type = {MOVIE_TYPE} and guid is not null"
    ).selectExpr(
        "guid",
        "view_id",
        "account_id",
        "link",
        "nullif(lower(title), '') as title",
        "year(originally_available_at) as year",
        f"{times.epoch_seconds('viewed_at')} as at",
    )
    ground_truth = (
        logs.keys.filter("kind = 'movies'")
        .groupBy("link")
        .agg(F.min("tracker_id").alias("truth"))
    )
    return (
        first_per_key(views, ["guid"], ["view_id"])
        .transform(lookup, ground_truth, ["link"])
        .selectExpr(
            "* except (link)",
            f"{_normalize_title('title')} as name",
            f"if(truth is null, 'open', {train_test_split_sql('view_id')}) as split",
        )
    )


def _generate_candidates(guids: DataFrame, plays: DataFrame) -> DataFrame:
    """Return one row per guid and candidate movie, with a flag for each match signal."""

    def get_most_played(*keys: str) -> DataFrame:
        play_counts = plays.dropna(subset=list(keys)).groupBy(*keys, "tracker").count()
        return first_per_key(play_counts, keys, ["-count", "tracker"])

    def match_on_keys(movies: DataFrame, *keys: str) -> DataFrame:
        return lookup(guids, movies, keys, "inner").selectExpr(
            "view_id", "tracker", "bigint(null) as gap"
        )

    def match_nearest_play(*keys: str) -> DataFrame:
        join_inputs = (df.dropna(subset=[*keys, "at"]) for df in (guids, plays))
        nearest = nearest_join(*join_inputs, keys, "view_id", "id").join(
            plays.select("id", "tracker"), "id"
        )
        return nearest.selectExpr("view_id", "tracker", "abs(gap) as gap")

    candidates_by_signal = {
        "same_title": match_on_keys(
            plays.groupBy("title").agg(F.min("tracker").alias("tracker")), "title"
        ),
        "same_name": match_on_keys(get_most_played("name"), "name"),
        "same_name_and_year": match_on_keys(
            get_most_played("name", "year"), "name", "year"
        ),
        "own_play_of_name": match_nearest_play("account_id", "name"),
        "own_nearest_play": match_nearest_play("account_id"),
    }
    candidate_dfs = (
        df.selectExpr("*", f"'{signal}' as clue")
        for signal, df in candidates_by_signal.items()
    )
    flags = (
        expr(f"bool_or(clue = '{signal}') as {signal}") for signal in MATCH_SIGNALS
    )
    return (
        reduce(DataFrame.union, candidate_dfs)
        .groupBy("view_id", "tracker")
        .agg(F.min("gap").alias("gap"), *flags)
    )


def learn_title_linker(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the most likely tracker movie for each staged movie guid, with a confidence score."""
    logs = Logs.open(spark, location, settings)
    plays = (
        logs["history_movies"]
        .filter("tracker is not null")
        .selectExpr(
            "id",
            "account_id",
            "tracker",
            "lower(title) as title",
            f"{_normalize_title('title')} as name",
            "movie_year as year",
            f"{times.epoch_seconds(times.to_local('watched_at', settings.time_zone))} as at",
        )
    )
    guids, plays = materialize_all(_get_movie_guids(logs), plays)
    movies = plays.groupBy("tracker").agg(
        expr("max_by(name, id) filter (where name is not null) as movie_name"),
        expr("max_by(year, id) filter (where year is not null) as movie_year"),
        expr("count(*) as plays"),
    )
    examples = materialize(
        _generate_candidates(guids, plays)
        .transform(lookup, movies, ["tracker"])
        .join(guids.select("view_id", "name", "year", "split", "truth"), "view_id")
        .selectExpr("*", "int(tracker = truth) as label")
    )
    scored = examples.select(
        "view_id", "tracker", fit_probability(examples, FEATURES).alias("confidence")
    )
    best_matches = first_per_key(scored, ["view_id"], ["-confidence", "tracker"])
    return guids.join(best_matches, "view_id", "left").selectExpr(
        "guid", "split", "truth as label", "tracker as predicted_tracker", "confidence"
    )
