"""Test parsing transcripts into chat turns. All conversations are synthetic."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from tests.helpers import to_records, values
from tests.llm.texts import random_text, table
from watchledger.llm.chat import fit_transcript_model, format_transcripts, viterbi

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PARTS_SCHEMA = "conv_id long, part long, text string"


def make_conversation(rng, conv_id, n_turns):
    """Generate (conv_id, turn, role, raw text, content) rows; some omit the speaker marker."""
    speakers = rng.choice(
        [("Caller", "Desk"), ("Human", "AI"), (f"x{conv_id}", f"y{conv_id}")]
    )
    rows = []
    for turn in range(n_turns):
        lines = [random_text(rng, rng.randint(2, 12)) for _ in range(rng.randint(1, 3))]
        content = "\n".join(lines + ["Note: mind this"] * (rng.random() < 0.2))
        marker = "" if turn % 5 == 3 else f"{speakers[turn % 2]}: "
        role = ("user", "assistant")[turn % 2]
        rows.append((conv_id, turn, role, f"{marker}{content}\n", content))
    return rows


def render_chatml(turns):
    return "".join(
        f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in turns
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [row[:4] for n in range(150) for row in make_conversation(rng, n, 6)]
    rows += [(None, None, "user", "x"), (1, 7, None, "x")]
    rows += [(1, 8, "user", None), (2, 9, "tool", "x")]
    return fit_transcript_model(table(spark, rows, TURNS_SCHEMA))


@pytest.mark.parametrize("last", [None, 4])
def test_viterbi_matches_brute_force(last):
    step_scores = np.random.default_rng(1).random((4, 10, 10))
    paths = (path for path in product(range(10), repeat=4) if last in (None, path[-1]))
    best_path = max(
        paths,
        key=lambda p: sum(
            s[transition] for s, transition in zip(step_scores, pairwise((2, *p)))
        ),
    )
    assert viterbi(step_scores, 2, last) == list(best_path)


def test_recovers_turns_from_held_out_conversations(spark, model):
    rng = Random(2)
    conversations = {n: make_conversation(rng, n, 7) for n in range(1000, 1060)}
    transcripts = [
        (n, 0, "\n".join(row[3] for row in rows)) for n, rows in conversations.items()
    ]
    actual = to_records(
        format_transcripts(table(spark, transcripts, PARTS_SCHEMA), model)
    )
    assert len(actual) == len(conversations)
    for row in actual:
        assert row["text"] == render_chatml(
            (turn[2], turn[4]) for turn in conversations[row["conv_id"]]
        )
        assert all(
            row["text"].startswith(m["content"], m["start"]) for m in row["messages"]
        )


def test_split_conversation_concatenates_to_full_rendering(spark, model, rows_per_task):
    rows = make_conversation(Random(3), 2000, 60)
    lines = "\n".join(row[3] for row in rows).split("\n")
    parts_df = table(
        spark,
        [(1, 0, "AI: hi"), *((None, *part) for part in enumerate(lines))],
        PARTS_SCHEMA,
    )
    rows_per_task(20)
    actual = values(
        format_transcripts(parts_df, model, 90, fan_in=12), "conv_id", "piece", "text"
    )
    assert (
        actual[0] == (1, 0, render_chatml([("assistant", "hi")])) and len(actual) > 50
    )
    assert "".join(text for *_, text in actual[1:]) == render_chatml(
        (row[2], row[4]) for row in rows
    )


def test_turn_spanning_pieces_is_marked_continued(spark, model):
    lines = ["Human: kalo mitu", "rensa veno", "pidal sami", "", "AI: kalo"]
    parts_df = table(spark, [(1, *part) for part in enumerate(lines)], PARTS_SCHEMA)
    for piece_chars, expected in ((1000, [False, False]), (20, [False, True, False])):
        pieces = values(
            format_transcripts(parts_df, model, piece_chars), "piece", "messages"
        )
        assert [
            message["continued"] for _, messages in pieces for message in messages
        ] == expected


def test_speaker_limit_warns_and_can_be_disabled(spark):
    turns_df = table(
        spark, [(n, 0, "user", f"name{n % 3}: hello") for n in range(30)], TURNS_SCHEMA
    )
    with pytest.warns(UserWarning, match="2 most frequent"):
        assert "name2" not in fit_transcript_model(turns_df, 2).emissions["speaker"]
    assert "name2" in fit_transcript_model(turns_df, None).emissions["speaker"]


def test_untrained_model_handles_edge_case_rows(spark):
    cases = [
        ([(0, None), (1, " \n")], []),
        (
            [(0, "\n### System:\nBe brief.\r\n[user] hi\n**Bot:** a\n\n\n  b")],
            [("system", "Be brief."), ("user", "hi"), ("assistant", "a\n\n\n  b")],
        ),
        (
            [(1, "<|assistant|> ok <|im_end|>"), (None, "[10:02] Q: so?")],
            [("user", "so?"), ("assistant", "ok < |im_end|>")],
        ),
        ([(0, "User: again"), (0, "User: again")], [("user", "again")] * 2),
        ([(0, "User: " + "long\n" * 20_000)], [("user", "\n".join(["long"] * 20_000))]),
    ]
    rows = [(n, *part) for n, (parts, _) in enumerate(cases) for part in parts]
    transcripts_df = table(spark, rows, PARTS_SCHEMA).selectExpr(
        "*", "1 as piece", "2 as offset"
    )
    model = fit_transcript_model(table(spark, [], TURNS_SCHEMA))
    assert values(format_transcripts(transcripts_df, model), "conv_id", "text") == [
        (n, render_chatml(turns)) for n, (_, turns) in enumerate(cases)
    ]
    assert format_transcripts(table(spark, [], PARTS_SCHEMA), model).isEmpty()
