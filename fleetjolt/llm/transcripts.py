"""Parse raw chat transcripts into turns and render them in a canonical format.

A hidden Markov model runs over a transcript's lines. Each state encodes a role and whether the line starts or continues
a turn. The observations are the line's speaker marker, if any, and a few formatting features. Viterbi decoding combines
these with the role transition probabilities, so it recovers turns with missing or unknown markers and ignores
false-positive markers. Each transcript is a single row, so parsing requires no shuffle.
"""

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, lit, regexp_replace, transform

from fleetjolt.functions.sql import array_of, columns
from fleetjolt.llm.batches import flat_map_batches, map_texts, values

ROLES = ("user", "assistant", "system")
TURNS_SCHEMA = "array<struct<role: string, text: string>>"

MAX_ROLES = 32
SPEAKER_BUCKETS = 2**15
"""Speaker names are stripped of digits and hashed, which bounds the model size regardless of their cardinality."""

FULL_WEIGHT_LINES = 32
"""A transcript's total training weight is capped at this many lines."""

NAMED_ROLE_ODDS = 1e7
"""Odds in favor of a role when a marker names it explicitly, even if the role has no training examples."""

_NAME = r"[^\W\d][\w.'-]{0,23}(?: \w[\w.'-]{0,23})?"
_MARKER_PATTERNS = (
    rf"<\|(?P<tag>{_NAME})\|>",
    rf"\[(?P<bracket>{_NAME})\]:?",
    rf"#+ (?P<heading>{_NAME})(?::|$)",
    rf"\*\*(?P<bold>{_NAME})(?::\*\*|\*\*:)",
    rf"(?P<label>{_NAME}):(?=\s|$)",
)
_MARKER = re.compile(f"(?:{'|'.join(_MARKER_PATTERNS)}) ?")
_LINE_BREAK = re.compile(r"\r?\n")
_PREVIOUS_STATE_FEATURE = "previous state"
_WEIGHT_UNIT = 2**20

Feature = tuple[str, str]


@dataclass(frozen=True)
class TranscriptParser:
    """An HMM stored as log probabilities. State ``2 * r`` starts a turn of role ``r``, and ``2 * r + 1`` continues it.

    The last row of ``transitions`` is the initial state distribution. ``emissions`` are relative to a feature's
    frequency across all states, so unseen features do not affect the score.
    """

    roles: Sequence[str]
    transitions: np.ndarray
    emissions: Mapping[Feature, np.ndarray]

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, roles: Sequence[str] | None = None
    ) -> "TranscriptParser":
        """Fit the model from state and feature counts over all labelled transcripts.

        The ``turns`` column lists each turn's ``role`` and raw ``text``, including the marker. ``roles`` defaults to
        ``collect_roles(labelled_df)``. Transcripts that are null or contain a null turn or an unlisted role are
        ignored. Without training examples, only markers that explicitly name a role start a turn.
        """
        roles = roles or collect_roles(labelled_df)
        num_states = 2 * len(roles)

        def count_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
            weights: Counter = Counter()
            for turns in values(batch["turns"]):
                if turns and all(turn and turn["role"] in roles for turn in turns):
                    weights.update(_count_weighted_features(turns, roles))
            return (
                (*feature, state, weight)
                for (feature, state), weight in weights.items()
            )

        by_state = array_of(
            f"sum(IF(state = {state}, weight, 0))" for state in range(num_states)
        )
        counts_df = (
            flat_map_batches(
                labelled_df.select("turns"),
                count_batch,
                "feature string, value string, state int, weight bigint",
            )
            .groupBy("feature", "value")
            .agg(*columns(by_state=by_state))
        )
        counts = {
            (row.feature, row.value): np.array(row.by_state) / _WEIGHT_UNIT
            for row in counts_df.collect()
        }

        transition_counts = np.array(
            [
                counts.pop((_PREVIOUS_STATE_FEATURE, str(state)), np.zeros(num_states))
                for state in range(num_states + 1)
            ]
        )
        from_state, to_state = np.indices(transition_counts.shape)
        smoothed = transition_counts + np.where(
            to_state % 2 == 0, 1 / 8, from_state // 2 == to_state // 2
        )
        with np.errstate(divide="ignore"):
            transitions = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
        role_emissions = {
            ("names", role): np.log(NAMED_ROLE_ODDS) * np.eye(num_states)[2 * idx]
            for idx, role in enumerate(roles)
        }
        return cls(
            tuple(roles), transitions, _estimate_emissions(counts) | role_emissions
        )

    def turns(self, transcript: Column | str) -> Column:
        """Parse a transcript into turns of ``role`` and ``text``, stripping markers and surrounding blank lines.

        Every line is assigned to a turn. Null or blank transcripts have no turns. Ties go to the role listed first.
        """
        return map_texts(
            transcript, lambda texts: map(self._parse, values(texts)), TURNS_SCHEMA
        )

    def _parse(self, transcript: bytes) -> list[tuple[str, str]]:
        if not transcript.strip():
            return []
        lines = _LINE_BREAK.split(transcript.decode(errors="replace").strip("\r\n"))
        turns: list[tuple[str, list[str]]] = []
        for line, state in zip(
            lines, self._viterbi(_extract_features(lines, self.roles)), strict=True
        ):
            if state % 2:
                turns[-1][1].append(line)
            else:
                marker = _MARKER.match(line)
                turns.append(
                    (self.roles[state // 2], [line[marker.end() :] if marker else line])
                )
        return [(role, "\n".join(content).strip("\n")) for role, content in turns]

    def _viterbi(self, observations: Iterator[list[Feature]]) -> list[int]:
        path_scores = self.transitions[-1:]
        backpointers = []
        for features in observations:
            backpointers.append(path_scores.argmax(axis=0))
            scores = path_scores.max(axis=0) + sum(
                self.emissions.get(feature, 0) for feature in features
            )
            path_scores = scores[:, None] + self.transitions[:-1]
        states = [scores.argmax()]
        for predecessors in backpointers[:0:-1]:
            states.append(predecessors[states[-1]])
        return states[::-1]


def collect_roles(labelled_df: DataFrame) -> tuple[str, ...]:
    """Return the default ``ROLES`` followed by any other roles in the ``turns`` column."""
    role_rows = (
        labelled_df.selectExpr("explode(turns.role)")
        .dropna()
        .distinct()
        .take(MAX_ROLES + 1)
    )
    if len(role_rows) > MAX_ROLES:
        raise ValueError(
            f"there are more than {MAX_ROLES} roles; are they the speakers' names?"
        )
    return (*ROLES, *sorted({role for (role,) in role_rows} - set(ROLES)))


def render_chatml(turns: Column | str) -> Column:
    """Render turns as ChatML, escaping control tokens in the text with a space to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        text = regexp_replace(turn["text"], r"<(?=\|im_(?:start|end)\|>)", "< ")
        return concat_ws(
            "", lit("<|im_start|>"), turn["role"], lit("\n"), text, lit("<|im_end|>\n")
        )

    return concat_ws("", transform(turns, render_turn))


def format_chats(transcripts: DataFrame, parser: TranscriptParser) -> DataFrame:
    """Parse the ``transcript`` column, adding or replacing ``turns`` and its ChatML rendering, ``chat``."""
    return transcripts.withColumn("turns", parser.turns("transcript")).withColumn(
        "chat", render_chatml("turns")
    )


def _estimate_emissions(
    counts: Mapping[Feature, np.ndarray],
) -> dict[Feature, np.ndarray]:
    """Estimate smoothed emission log ratios for each feature value.

    Counts are normalized over only the lines that have the feature. Otherwise, a marker's presence would be counted
    once for every feature derived from it.

    Each state is smoothed towards the pooled turn-start or continuation states, so that even a rare role's turn does
    not continue past a marker. Roles are assumed to differ mainly in their speaker names.
    """
    line_counts: Counter = Counter()
    for (name, _), state_counts in counts.items():
        line_counts[name] += state_counts

    def pool_roles(state_counts: np.ndarray) -> np.ndarray:
        return np.resize(state_counts.reshape(-1, 2).sum(axis=0), len(state_counts))

    def estimate_emission(name: str, state_counts: np.ndarray) -> np.ndarray:
        marginal = state_counts.sum() / line_counts[name].sum()
        prior_weight = 1 if name == "speaker" else FULL_WEIGHT_LINES
        prior = (pool_roles(state_counts) + marginal) / (
            pool_roles(line_counts[name]) + 1
        )
        return np.log(
            (state_counts + prior_weight * prior)
            / (line_counts[name] + prior_weight)
            / marginal
        )

    return {
        feature: estimate_emission(feature[0], state_counts)
        for feature, state_counts in counts.items()
    }


def _extract_features(
    lines: list[str], roles: Sequence[str]
) -> Iterator[list[Feature]]:
    markers = [_MARKER.match(line) for line in lines]
    style_counts = Counter(marker.lastgroup for marker in markers if marker)
    dominant_style = max(style_counts, key=style_counts.get, default=None)
    speakers: dict[str, int] = {}
    in_code_block, prev_line = False, ""
    for line, marker in zip(lines, markers, strict=True):
        style = (
            "none"
            if not marker
            else marker.lastgroup if marker.lastgroup == dominant_style else "unusual"
        )
        content = (line[marker.end() :] if marker else line).rstrip()
        features = [
            ("marker", "fenced" if in_code_block else style),
            ("after blank", str(not prev_line.strip())),
            ("length", str(len(content).bit_length())),
            ("ending", content[-1] if content.endswith(tuple(".?!:")) else "other"),
        ]
        if marker and not in_code_block:
            name = marker[marker.lastgroup].lower()
            features += [
                (
                    "speaker",
                    str(zlib.crc32(re.sub(r"\d", "", name).encode()) % SPEAKER_BUCKETS),
                ),
                (
                    "earlier speakers",
                    str(min(speakers.setdefault(name, len(speakers)), 3)),
                ),
            ]
            if name in roles and style == dominant_style:
                features.append(("names", name))
        yield features
        in_code_block ^= line.startswith("```") and line.count("```") == 1
        prev_line = line


def _count_weighted_features(
    turns: list[dict], roles: Sequence[str]
) -> dict[tuple[Feature, int], int]:
    """Return a labelled transcript's weighted (feature, state) counts, including the previous state as a feature."""
    lines, states = [], [2 * len(roles)]
    for turn in turns:
        turn_lines = _LINE_BREAK.split(turn["text"] or "")
        start_state = 2 * roles.index(turn["role"])
        lines += turn_lines
        states += [start_state] + [start_state + 1] * (len(turn_lines) - 1)
    counts = Counter(
        (feature, state)
        for features, prev_state, state in zip(
            _extract_features(lines, roles), states, states[1:]
        )
        for feature in (*features, (_PREVIOUS_STATE_FEATURE, str(prev_state)))
    )
    # Use integer weights so that sums do not depend on aggregation order.
    weight = _WEIGHT_UNIT * min(FULL_WEIGHT_LINES / len(lines), 1)
    return {key: math.ceil(count * weight) for key, count in counts.items()}
