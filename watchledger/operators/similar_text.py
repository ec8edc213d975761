"""An exact edit-distance join using segment signatures (Li, Deng, Wang and Feng, VLDB 2012)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from watchledger.operators.skew import skew_join


def fuzzy_join_texts(
    probes: DataFrame, targets: DataFrame, on: Sequence[str], max_distance: int
) -> DataFrame:
    """Return the distinct text pairs that share a join key and are within ``max_distance`` edits.

    Both inputs must have the ``on`` columns and ``text``. The result has the ``on`` columns,
    ``text``, ``target_text`` and ``distance``, measured in code points.

    Each target is split into ``max_distance + 1`` segments. By the pigeonhole principle, a match
    leaves at least one segment unedited and near its original offset, so only texts that share
    such a segment need to be compared.
    """
    num_segments = max_distance + 1
    start_expr = f"(size * part div {num_segments})"
    width_expr = f"(size * (part + 1) div {num_segments} - {start_expr})"
    # Edits before the first unedited segment bound its shift; edits after it bound the remaining
    # length difference.
    alignments = ", ".join(
        f"struct({length_diff}, {segment_index}, {shift})"
        for length_diff in range(-max_distance, num_segments)
        for segment_index in range(num_segments)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff + shift) <= max_distance - segment_index
    )
    signature_cols = [*on, "size", "part", "segment"]

    target_segments = (
        targets.select(*on, "text")
        .distinct()
        .selectExpr(
            "*", "length(text) as size", f"explode(sequence(0, {max_distance})) as part"
        )
        .selectExpr(
            *on,
            "size",
            "part",
            f"substr(text, int({start_expr} + 1), int({width_expr})) as segment",
            "text as target_text",
        )
    )
    probe_segments = (
        probes.select(*on, "text")
        .distinct()
        .selectExpr("*", f"inline(array({alignments})) as (growth, part, shift)")
        .selectExpr("*", "length(text) + growth as size")
        .filter(f"size >= 0 and {start_expr} + shift >= 0")
        .selectExpr(
            *on,
            "size",
            "part",
            f"substr(text, int({start_expr} + shift + 1), int({width_expr})) as segment",
            "text",
        )
    )
    # Disable broadcast: Spark estimates both sides from their source files, but the exploded rows
    # are many times larger.
    return (
        skew_join(probe_segments, target_segments, signature_cols, broadcast=False)
        .selectExpr(
            *on,
            "text",
            "target_text",
            f"levenshtein(text, target_text, {max_distance}) as distance",
        )
        .filter("distance >= 0")
        .distinct()
    )
