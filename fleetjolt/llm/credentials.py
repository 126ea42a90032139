"""Detect and redact secrets using regex rules and formats inferred from labelled credentials.

One probabilistic automaton is trained per credential kind, and another for ordinary text. Every long token is a
candidate, and is classified as a secret if it is much more likely under a credential format than as ordinary text.
This detects credentials that appear without the context a rule requires.
"""

import math
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, xxhash64

from fleetjolt.llm.batches import flat_map_batches, map_texts, values
from fleetjolt.llm.corpus import text_bytes
from fleetjolt.llm.format_automaton import FormatAutomaton
from fleetjolt.llm.words import merge_spans
from fleetjolt.operators.materialize import materialize_with_metrics


class SecretRule(NamedTuple):
    """A regex whose single capture group is a secret if it has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int


# Match values assigned to sensitive names, cloud access key ids, and long hexadecimal strings.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    SecretRule("access", r"(AKIA[A-Z0-9]+)", 18),
    SecretRule("hex", r"([0-9a-f]{16,})", 16),
)
CANDIDATE_RULE = SecretRule(
    "format", r"([A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]={0,2})", 16
)

MAX_FORMAT_BITS = 7.0
"""Maximum bits per character for a format to match. Random Base64, the highest-entropy credential format, needs six."""

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, format: string, evidence: double, match_start: bigint>>"
_WHOLE_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]+")


@dataclass(frozen=True)
class SecretScanner:
    """Secret detector with one automaton per credential kind and a baseline automaton for ordinary tokens.

    A candidate's *evidence* is the log-likelihood ratio of its most likely format to the baseline, in bits per character.
    """

    formats: Mapping[str, FormatAutomaton]
    ordinary: FormatAutomaton
    min_evidence: float = 1.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        credentials: DataFrame | None = None,
        max_examples: int = 1000,
        max_length: int = 256,
    ) -> "SecretScanner":
        """Train on the rule matches in all of ``docs`` and on optional labelled ``credentials`` (``kind``, ``value``).

        Ordinary tokens are sampled from every document, among those too short to be candidates. Each automaton is
        trained on at most ``max_examples`` distinct values of up to ``max_length`` characters, sampled by hash.
        Credentials with a null kind or value are ignored. With no credential examples, only the rules detect secrets.
        """
        examples = flat_map_batches(
            docs.select(text_bytes().alias("text")),
            _extract_labelled_tokens,
            "kind string, value string",
        )
        if credentials is not None:
            examples = examples.union(credentials.select("kind", "value").dropna())
        examples, metrics = materialize_with_metrics(
            examples.filter(f"length(value) <= {max_length}").distinct(),
            kinds="collect_set(kind)",
        )

        def fit_automaton(kind: str | None) -> FormatAutomaton:
            sample = (
                examples.filter(col("kind").eqNullSafe(kind))
                .orderBy(xxhash64("value"))
                .limit(max_examples)
            )
            return FormatAutomaton.infer(row.value for row in sample.collect())

        return cls(
            {kind: fit_automaton(kind) for kind in sorted(metrics["kinds"])},
            fit_automaton(None),
        )

    def spans(self, text: Column | str = "text") -> Column:
        """Return secret spans sorted by ``start``, then by rule order. Null or empty text has no spans.

        Offsets are in code points, and ``end`` is exclusive. Rule matches are always reported with the rule's
        ``kind``. Candidates with enough ``evidence`` are added with the kind 'format', unless a rule matched the exact
        same span. Their ``format`` is the most likely one, with ties broken by name. ``match_start`` is the start of
        the full match: the offset of the name for an assignment, and ``start`` otherwise.
        """
        return map_texts(
            text,
            lambda texts: (findings for _, findings in self._scan(texts)),
            SPANS_SCHEMA,
        )

    def redacted(
        self, text: Column | str = "text", replacement: str = "[SECRET]"
    ) -> Column:
        """Replace each secret, or group of overlapping secrets, with ``replacement``. Nulls are preserved."""

        def redact(texts: pa.Array) -> Iterator[str | None]:
            for content, findings in self._scan(texts):
                offsets = [
                    0,
                    *(
                        offset
                        for span in merge_spans(span[1:3] for span in findings)
                        for offset in span
                    ),
                    None,
                ]
                clean_segments = (
                    content[start:end]
                    for start, end in zip(offsets[::2], offsets[1::2], strict=True)
                )
                yield replacement.join(clean_segments) if findings else None

        return coalesce(map_texts(text, redact, "string"), text)

    def _scan(self, texts: pa.Array) -> Iterator[tuple[str, list[tuple]]]:
        for content, matches in _find_rule_matches(texts, (*RULES, CANDIDATE_RULE)):
            findings = []
            rule_spans = {
                (start, end)
                for kind, start, end, _ in matches
                if kind != CANDIDATE_RULE.kind
            }
            for kind, start, end, match_start in matches:
                if kind != CANDIDATE_RULE.kind:
                    findings.append((kind, start, end, None, None, match_start))
                elif (start, end) not in rule_spans and (
                    format_match := self._judge(content[start:end])
                ):
                    findings.append((kind, start, end, *format_match, match_start))
            yield content, findings

    def _judge(self, candidate: str) -> tuple[str, float] | None:
        """Return the candidate's most likely format and its evidence, or None if it is not classified as a secret."""
        costs = (
            (automaton.bits(candidate), kind)
            for kind, automaton in self.formats.items()
        )
        bits, kind = min(costs, default=(math.inf, None))
        evidence = (self.ordinary.bits(candidate) - bits) / len(candidate)
        return (
            (kind, evidence)
            if bits <= MAX_FORMAT_BITS * len(candidate)
            and evidence >= self.min_evidence
            else None
        )


def _find_rule_matches(
    texts: pa.Array, rules: tuple[SecretRule, ...]
) -> Iterator[tuple[str, list[tuple[str, int, int, int]]]]:
    """Yield each text with every rule's leftmost non-overlapping matches, sorted by start, then by rule order."""
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    # Prefilter with Arrow: its regex matcher returns no offsets, but rules out most texts many times faster.
    match_flags = zip(
        *(pc.match_substring_regex(texts, rule.pattern).to_pylist() for rule in rules),
        strict=True,
    )
    for text, rule_flags in zip(values(texts), match_flags, strict=True):
        content = text.decode(errors="replace")
        matches = [
            (rule.kind, *match.span(1), match.start())
            for rule, pattern, has_match in zip(
                rules, patterns, rule_flags, strict=True
            )
            if has_match
            for match in pattern.finditer(content)
            if len(match[1]) >= rule.min_length
        ]
        yield content, sorted(matches, key=lambda match: match[1])


def _extract_labelled_tokens(batch: pa.RecordBatch) -> Iterator[tuple[str | None, str]]:
    """Yield (kind, value) for each rule match, plus up to one hash-sampled ordinary token per text with kind None."""
    for content, matches in _find_rule_matches(batch["text"], RULES):
        yield from ((kind, content[start:end]) for kind, start, end, _ in matches)
        token = _WHOLE_TOKEN.search(
            content, zlib.crc32(content.encode()) % max(len(content), 1)
        )
        if (
            token
            and len(token[0]) < CANDIDATE_RULE.min_length
            and all(end != token.end() for _, _, end, _ in matches)
        ):
            yield None, token[0]
