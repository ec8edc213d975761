"""Compare the ID membership operators with Python's built-in sets."""

from random import Random

import pytest

from tests.helpers import explain_plan, values
from watchledger.operators.id_sets import with_id_flags, exclude_ids


@pytest.mark.parametrize(("task_rows", "is_broadcast"), [(250_000, True), (2, False)])
def test_membership_flags_are_exact_for_arbitrary_ids(
    spark, rows_per_task, task_rows, is_broadcast
):
    rng = Random(1)
    sparse_ids = (rng.randrange(-(2**63), 2**63) for _ in range(100))
    id_pool = [None, -(2**63), 2**63 - 1, *range(-130, 130), *sparse_ids]
    lookup_rows = [
        (None, True),
        *((rng.choice(id_pool), rng.choice([True, False, None])) for _ in id_pool),
    ]
    input_df = spark.createDataFrame(list(enumerate(id_pool * 2)), "place int, id long")
    lookup_df = spark.createDataFrame(lookup_rows, "id long, chosen boolean")
    known_ids = {key for key, _ in lookup_rows} - {None}
    chosen_ids = {key for key, is_chosen in lookup_rows if is_chosen} - {None}

    rows_per_task(task_rows)
    flagged_df = with_id_flags(input_df, lookup_df, "id", known="true", chosen="chosen")
    assert ("Broadcast" in explain_plan(flagged_df)) == is_broadcast
    assert values(flagged_df, *flagged_df.columns) == [
        (index, key, key in known_ids, key in chosen_ids)
        for index, key in enumerate(id_pool * 2)
    ]
    assert values(exclude_ids(input_df, lookup_df, "id"), "place", "id") == [
        (index, key) for index, key in enumerate(id_pool * 2) if key not in known_ids
    ]
