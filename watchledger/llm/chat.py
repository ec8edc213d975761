"""Parse raw chat transcripts into canonical turns with a hidden Markov model.

Each line has a hidden state: the role of its turn, and whether the line opens that turn, continues
it or is blank. The observations are the line's speaker marker, if any, and its format features.
Viterbi decoding can therefore assign roles to unseen speaker names and to turns with no marker,
and does not mistake a line such as "Note: ..." within an answer for a new turn.

Long conversations are split into chunks that are decoded in separate tasks. Each chunk is reduced
to a matrix of the best scores between all pairs of states, and a tree reduction over those matrices
finds the states at the chunk boundaries, so the path is still optimal for the whole conversation.
"""

from __future__ import annotations

import re
import warnings
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnull, when

from watchledger.llm.batches import apply_row_udf, sanitize_text
from watchledger.operators.ordered import OrderedGroups, after, before
from watchledger.operators.skew import join_null_safe
from watchledger.scratch import materialize_with_cleanup, materialize, scratch_scope

# Each role and its default speaker names, used as the prior before training.
ROLES = {
    "system": ("system", "instructions"),
    "user": ("user", "human", "customer", "question", "q"),
    "assistant": ("assistant", "ai", "bot", "agent", "answer", "a"),
}

# The delimiters of a turn in the ChatML format.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_OPENS, _CONTINUES, _BLANK = range(3)
_START_STATE = 3 * len(ROLES)
_N_STATES = _START_STATE + 1
_NO_MARKER, _OTHER = "", "(other)"

_SPEAKER_PATTERN = r"[^\W\d_][\w.-]{0,19}(?:[ ][\w.-]{1,19})?"
_SPEAKER_MARKER = re.compile(
    rf"""(?:\[?\d\d?:\d\d(?::\d\d)?\]?[ ])?
    (?: <\|?({_SPEAKER_PATTERN})\|?> | \[({_SPEAKER_PATTERN})\]:? | \#{{1,4}}[ ]?({_SPEAKER_PATTERN})(?::|$)
      | (?:\*\*)?({_SPEAKER_PATTERN})(?:\*\*)?:(?:\*\*)? ) (?:\s+|$)""",
    re.VERBOSE,
)
_LINE_PREFIX = re.compile(r"(\s)|(>)|(```)|([-*]\s|\d+[.)]\s)|()")

_MESSAGE_TYPE = "struct<role: string, content: string, start: long, continued: boolean>"
_FORMATTED_SCHEMA = f"messages array<{_MESSAGE_TYPE}>, text string"


@dataclass(frozen=True)
class TranscriptModel:
    """HMM parameters: transition and per-feature emission log-probabilities."""

    transitions: np.ndarray
    emissions: dict[str, dict[str, np.ndarray]]

    def step(self, line: str) -> np.ndarray:
        """Return the transition plus emission log-probability of ``line`` for each state pair."""
        if not line.strip():
            return self.transitions + np.where(_blank_state_mask(), 0, -np.inf)
        scores = np.where(_blank_state_mask(), -np.inf, 0)
        for feature, value in _extract_line_features(line).items():
            log_probs = self.emissions[feature]
            scores = scores + log_probs.get(value, log_probs[_OTHER])
        return self.transitions + scores


def fit_transcript_model(
    turns: DataFrame, max_speakers: int | None = 1_000
) -> TranscriptModel:
    """Fit the model from the transition and emission counts of all labelled ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, the raw turn including its speaker
    marker. The ``max_speakers`` names that open the most turns are modelled individually and the
    rest share one bucket, with a warning; None keeps every name that opens at least ten turns.
    Rows with no text or an unknown role are ignored. Empty input yields only the prior: default
    speaker names and alternating roles.
    """
    valid_turns = turns.selectExpr(
        "conv_id", "turn", "lower(role) as role", "text"
    ).filter(col("role").isin(*ROLES) & col("text").rlike(r"\S"))
    ordered = OrderedGroups.of(valid_turns, ["conv_id"], ["turn", "role", "text"]).scan(
        earlier=before("sum", "1"), following=after("min", "struct(turn, role)")
    )
    labelled = ordered.rows.select(
        "role", sanitize_text("text").alias("text"), isnull("earlier"), "following.role"
    ).toDF("role", "text", "is_first", "next_role")
    group_keys = ["feature", "value", "state"]
    with scratch_scope(turns.sparkSession):
        batch_counts = labelled.mapInArrow(
            _count, "feature string, value string, state long, n long"
        )
        counts = materialize(
            batch_counts.groupBy(group_keys).agg(F.sum("n").alias("n"))
        )
        speakers = (
            counts.filter(
                f"feature = 'speaker' and state % 3 = {_OPENS} and value != ''"
            )
            .groupBy("value")
            .agg(F.sum("n").alias("n"))
            .filter("n >= 10")
            .orderBy(desc("n"), "value")
        )
        speakers = (
            speakers.collect()
            if max_speakers is None
            else speakers.take(max_speakers + 1)
        )
        if len(speakers[:max_speakers]) < len(speakers):
            warnings.warn(
                f"only the {max_speakers} most frequent names are learned", stacklevel=2
            )
            speakers.pop()
        known_speakers = [
            _NO_MARKER,
            *(row.value for row in speakers),
            *sum(ROLES.values(), ()),
        ]
        is_rare = (col("feature") == "speaker") & ~col("value").isin(known_speakers)
        counts = counts.withColumn(
            "value", when(is_rare, _OTHER).otherwise(col("value"))
        )
        totals = counts.groupBy(group_keys).agg(F.sum("n")).collect()
    return _estimate_model(
        _prior_counts() + Counter({tuple(row[:3]): row[3] for row in totals})
    )


def format_transcripts(
    transcripts: DataFrame,
    model: TranscriptModel,
    piece_chars: int = 1 << 18,
    fan_in: int = 1024,
) -> DataFrame:
    """Parse raw transcripts into turns and render them as ChatML.

    ``transcripts`` has ``conv_id``, ``part`` and ``text``; a transcript may be one row or several,
    split at any line boundary. The result has ``conv_id``, the chunk index ``piece``, the rendered
    ``text``, and ``messages`` with each turn's role, content and the content's ``start`` offset in
    that text, for loss masks. Turn delimiters within content are escaped by inserting a space.

    Each conversation yields one row unless it exceeds ``piece_chars``. In that case, concatenating
    its chunks in order gives the full rendered text, and a message that continues a turn from the
    previous chunk is marked ``continued``.

    Rows with a null ``conv_id`` form one conversation. Null parts sort first, ties are broken by
    text, and duplicate rows are kept. A conversation with only null or blank texts has no messages
    and an empty text. Extra columns are dropped regardless of name. Empty input gives empty output.
    """
    rows = transcripts.select("conv_id", "part", sanitize_text("text").alias("text"))
    chunks = materialize_with_cleanup(
        rows.sparkSession, partial(_split_into_chunks, rows, piece_chars)
    )
    single_chunk = chunks.filter("is_first and is_last")
    with_states = single_chunk.selectExpr(
        "*", f"{_START_STATE} as entry", "int(null) as exit"
    )
    multi_chunk = chunks.filter("not (is_first and is_last)")
    if not multi_chunk.isEmpty():
        matrix = apply_row_udf(
            partial(_transfer_matrix, model), "array<double>", "text"
        )
        states = _find_boundary_states(
            multi_chunk.select("conv_id", "piece", matrix.alias("matrix")), fan_in
        )
        with_states = with_states.unionByName(
            join_null_safe(multi_chunk, states, ["conv_id", "piece"], "inner")
        )
    formatted = apply_row_udf(
        partial(_format_chunk, model),
        _FORMATTED_SCHEMA,
        "text",
        "entry",
        "exit",
        "is_last",
    )
    return with_states.select("conv_id", "piece", formatted.alias("formatted")).select(
        "conv_id", "piece", "formatted.*"
    )


def viterbi(
    steps: Iterable[np.ndarray], entry: int, last: int | None = None
) -> list[int]:
    """Return the most likely path, one state per step, from ``entry`` to ``last`` if given."""
    best_scores = np.where(np.arange(_N_STATES) == entry, 0, -np.inf)
    backpointers = []
    for step in steps:
        scores = best_scores[:, None] + step
        backpointers.append(scores.argmax(axis=0).astype(np.uint8).tobytes())
        best_scores = scores.max(axis=0)
    path = [int(best_scores.argmax()) if last is None else last]
    for prev_states in reversed(backpointers):
        path.append(prev_states[path[-1]])
    return path[-2::-1]


def _state_index(role: str, line_type: int) -> int:
    return 3 * list(ROLES).index(role) + line_type


def _blank_state_mask() -> list[bool]:
    return [state == _START_STATE or state % 3 == _BLANK for state in range(_N_STATES)]


def _split_lines(text: str) -> list[str]:
    return text.replace("\r\n", "\n").split("\n")


def _split_marker(line: str) -> tuple[str, str]:
    """Split a line into its lowercase speaker name (empty if none) and the remaining content."""
    match = _SPEAKER_MARKER.match(line)
    return (
        (match[match.lastindex].lower(), line[match.end() :])
        if match
        else (_NO_MARKER, line)
    )


def _extract_line_features(line: str) -> dict[str, str]:
    speaker, content = _split_marker(line)
    last_char = content.rstrip()[-1:]
    return {
        "speaker": speaker,
        "length": str(len(content).bit_length()),
        "lead": str(_LINE_PREFIX.match(line).lastindex),
        "ending": last_char if last_char in ".?!:" else "w",
    }


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count emissions and transitions per state, with transitions under the ``next`` feature."""
    for batch in batches:
        counts = Counter()
        for role, text, is_first, next_role in zip(*batch.to_pydict().values()):
            states = []
            for line in _split_lines(text.lstrip()):
                line_type = (
                    _OPENS if not states else _CONTINUES if line.strip() else _BLANK
                )
                states.append(_state_index(role, line_type))
                if line_type != _BLANK:
                    counts.update(
                        (*emission, states[-1])
                        for emission in _extract_line_features(line).items()
                    )
            path = (
                [_START_STATE] * is_first
                + states
                + ([_state_index(next_role, _OPENS)] if next_role else [])
            )
            counts.update(
                ("next", str(next_state), state) for state, next_state in pairwise(path)
            )
        if counts:
            columns = map(pa.array, [*zip(*counts), list(counts.values())])
            yield pa.record_batch(list(columns), ["feature", "value", "state", "n"])


def _prior_counts() -> Counter:
    """Return the prior pseudo-counts. Transitions not listed here are impossible."""
    counts = Counter({("next", str(_START_STATE), _START_STATE): 1})
    for role, names in ROLES.items():
        opens, continues, blank = (
            _state_index(role, line_type) for line_type in (_OPENS, _CONTINUES, _BLANK)
        )
        counts["next", str(opens), _START_STATE] = (
            0.1 if role == "assistant" else 1 + (role == "user")
        )
        for state in (opens, continues, blank):
            counts["next", str(continues), state] = counts[
                "next", str(blank), state
            ] = 1
            for next_role in ROLES:
                is_expected = next_role == ("assistant" if role == "user" else "user")
                counts["next", str(_state_index(next_role, _OPENS)), state] = (
                    1 if is_expected else 0.02
                )
        counts.update({("speaker", name, opens): 4 for name in names})
        counts.update(
            {("speaker", _OTHER, opens): 4, ("speaker", _NO_MARKER, opens): 0.2}
        )
        counts.update(
            {("speaker", _OTHER, continues): 1, ("speaker", _NO_MARKER, continues): 20}
        )
    return counts


def _estimate_model(counts: Counter) -> TranscriptModel:
    def compute_log_probs(
        feature: str, values: list[str], smoothing: float
    ) -> np.ndarray:
        states = range(_N_STATES)
        table = smoothing + np.array(
            [[counts[feature, v, s] for s in states] for v in values]
        )
        with np.errstate(divide="ignore"):
            # Round to multiples of 2**-16 so that sums are exact however the steps are grouped.
            return np.round(np.log(table / table.sum(axis=0)) * 2**16) / 2**16

    emissions = {}
    for feature in _extract_line_features(""):
        values = sorted(
            {_OTHER, *(value for name, value, _ in counts if name == feature)}
        )
        smoothing = 0.001 if feature == "speaker" else 1.0
        emissions[feature] = dict(
            zip(values, compute_log_probs(feature, values, smoothing))
        )
    return TranscriptModel(
        compute_log_probs("next", list(map(str, range(_N_STATES))), 0.0).T, emissions
    )


def _split_into_chunks(rows: DataFrame, piece_chars: int) -> DataFrame:
    ordered = OrderedGroups.of(rows, ["conv_id"], ["part", "text"]).scan(
        offset=before("sum", "bigint(length(text)) + 1")
    )
    chunks = materialize(
        ordered.rows.groupBy(
            "conv_id", expr(f"coalesce(offset, 0) div {piece_chars} as piece")
        )
        .agg(expr("array_sort(collect_list(struct(offset, text))) as parts"))
        .selectExpr("conv_id", "piece", r"array_join(parts.text, '\n') as text")
    )
    last_chunks = (
        chunks.filter("piece > 0").groupBy("conv_id").agg(F.max("piece").alias("last"))
    )
    return join_null_safe(
        chunks, materialize(last_chunks), ["conv_id"], "left"
    ).selectExpr(
        *chunks.columns, "piece = 0 as is_first", "piece = coalesce(last, 0) as is_last"
    )


def _max_plus_product(steps: Iterable[np.ndarray]) -> np.ndarray:
    """Return the flattened max-plus product of ``steps``: the best path score per state pair."""
    return reduce(
        lambda left, right: (left[:, :, None] + right).max(axis=1), steps
    ).ravel()


def _transfer_matrix(model: TranscriptModel, text: str) -> np.ndarray:
    return _max_plus_product(map(model.step, _split_lines(text)))


def _reshape_matrices(matrices: list[list[float]]) -> np.ndarray:
    return np.reshape(matrices, (-1, _N_STATES, _N_STATES))


def _find_boundary_states(chunk_matrices: DataFrame, fan_in: int) -> DataFrame:
    """Return each chunk's ``entry`` and ``exit`` state on its conversation's Viterbi path."""

    def decode_path(matrices: list, entry: int, last: int | None) -> list[int]:
        return [entry, *viterbi(_reshape_matrices(matrices), entry, last)]

    keys = ["conv_id", "piece"]
    groups = materialize(
        chunk_matrices.selectExpr(
            "conv_id", f"piece div {fan_in} as piece", "struct(piece, matrix) as step"
        )
        .groupBy(keys)
        .agg(expr("array_sort(collect_list(step)) as steps"))
    )
    if groups.filter("piece > 0").isEmpty():
        groups = groups.selectExpr("*", f"{_START_STATE} as entry", "int(null) as exit")
    else:
        product = apply_row_udf(
            lambda matrices: _max_plus_product(_reshape_matrices(matrices)),
            "array<double>",
            "steps.matrix",
        )
        group_states = _find_boundary_states(
            groups.select(*keys, product.alias("matrix")), fan_in
        )
        groups = join_null_safe(groups, group_states, keys, "inner")
    return (
        groups.withColumn(
            "path",
            apply_row_udf(decode_path, "array<int>", "steps.matrix", "entry", "exit"),
        )
        .selectExpr("conv_id", "path", "posexplode(steps.piece) as (place, piece)")
        .selectExpr(*keys, "path[place] as entry", "path[place + 1] as exit")
    )


def _format_chunk(
    model: TranscriptModel, text: str, entry: int, last: int | None, ends: bool
) -> tuple[list, str]:
    lines = _split_lines(text)
    turns = [(entry, [])]
    for line, state in zip(lines, viterbi(map(model.step, lines), entry, last)):
        if state != _START_STATE and state % 3 == _OPENS:
            turns.append((state, [_split_marker(line)[1]]))
        else:
            turns[-1][1].append(line if line.strip() else "")

    messages = []
    rendered = ""
    closing_tag = "" if entry == _START_STATE else f"{TURN_END}\n"
    for turn_index, (state, turn_lines) in enumerate(turns):
        content = "\n".join(turn_lines).strip("\n")
        for delimiter in (TURN_START, TURN_END):
            content = content.replace(delimiter, f"< {delimiter[1:]}")
        if turn_index:
            rendered += f"{closing_tag}{TURN_START}{list(ROLES)[state // 3]}\n"
            closing_tag = f"{TURN_END}\n"
        elif content:
            rendered += "\n\n" if entry % 3 == _BLANK or not turn_lines[0] else "\n"
        if turn_index or content:
            messages.append(
                (list(ROLES)[state // 3], content, len(rendered), not turn_index)
            )
            rendered += content
    return messages, rendered + closing_tag * ends
