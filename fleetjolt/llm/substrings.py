"""Exact substring deduplication using matching statistics against suffix automata.

The corpus is matched against itself. It is split into *sections* of a few hundred words, which overlap so that every
window is fully contained in one. Source sections are partitioned into shards of bounded size, with one automaton each.

Probing every automaton with all text would take quadratic time, so window hashes first identify candidate section
pairs. Each section is trimmed to its candidate range and routed only to the relevant shards. Only the automata decide
what is removed, by comparing the actual words. They are broadcast if their measured size allows it; otherwise each
is sent only to the tasks that need it. Documents with no shared text are never shuffled.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, count, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    isnotnull,
    least,
    lit,
    octet_length,
    when,
)

from fleetjolt.functions.sql import columns
from fleetjolt.llm.batches import flat_map_batches, split_text_batches, values
from fleetjolt.llm.corpus import DOCUMENT_KEY, checkpoint_with_metrics, text_bytes
from fleetjolt.llm.parcels import (
    PACKED_BATCH_SCHEMA,
    HashPartitions,
    serialize_fields,
    unpack_records,
    deserialize_fields,
)
from fleetjolt.llm.suffix_automaton import SuffixAutomaton
from fleetjolt.llm.words import HashedTexts, mark_run_starts, combined_hash, merge_spans
from fleetjolt.operators.bloom import bloom_filter_join
from fleetjolt.operators.materialize import prepare_lookup, prepare_lookup_with_metrics

SECTIONS_PER_VISIT = 2048
"""Target number of sections per probe batch. A shard probed by more sections is spread across tasks."""

_BYTES_PER_WORD = 4
_MAX_TEXT_BYTES = 2**31
_IS_SPACE = bytes(bytes([byte]).isspace() for byte in range(256))
_RANK = f"coalesce(doc.id, {2**62} + shiftrightunsigned(doc.text_hash, 2))"
_EDGE_COLUMNS = ("rank", "first", "last", "source_rank", "source_first", "source_last")
_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = 20,
    section_windows: int = 256,
    shard_words: int = 100_000,
    length_column: str | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_words`` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Earlier means in a document with a
    smaller id, or at a smaller offset in the same document. Matches are found in the original input, before any
    removal. Documents with a null id sort last. Their order, and that of different texts sharing an id, is arbitrary
    but deterministic. Duplicate rows count as one document and do not match each other. The last three parameters
    only tune task sizes; a ``length_column`` of approximate text lengths avoids a scan to measure them.

    Returns ``doc_id``, the remaining ``text`` with its whitespace preserved (null stays null), the ``removed`` spans
    as half-open ranges of word positions, and the number of words removed, ``n_removed``.
    """
    if min(min_words, section_windows, shard_words) < 1:
        raise ValueError("min_words, section_windows and shard_words must be positive")
    keyed = docs.selectExpr(f"{DOCUMENT_KEY} AS doc", "string(text) AS text")
    ranked = keyed.select("doc", expr(f"{_RANK} AS rank"), text_bytes().alias("text"))
    edges, metrics = checkpoint_with_metrics(
        _find_candidate_edges(
            ranked,
            _estimate_total_bytes(docs, length_column),
            min_words,
            section_windows,
        ),
        sources="approx_count_distinct(xxhash64(source_rank, source_section))",
    )
    num_shards = max(
        math.ceil(metrics["sources"] * (section_windows + min_words) / shard_words), 1
    )
    sections = checkpoint_with_metrics(
        _route_sections(ranked, edges, num_shards, min_words)
    )[0]
    spans = checkpoint_with_metrics(
        _find_duplicate_spans(
            _build_probe_batches(sections, _build_automata(sections)), min_words
        )
    )[0]
    return _remove_spans(keyed, spans)


def _estimate_total_bytes(docs: DataFrame, length_column: str | None) -> int:
    """Estimate the total text size in bytes, reading only texts without a positive declared length."""
    declared = col(length_column) if length_column else lit(None).cast("bigint")
    measured = docs.filter(declared.isNull() | (declared <= 0)).select(
        octet_length(text_bytes())
    )
    lengths = (
        docs.filter(declared > 0)
        .select(least(declared, lit(_MAX_TEXT_BYTES)).alias("length"))
        .union(measured)
    )
    return int(lengths.agg(*columns(total="coalesce(sum(length), 0)")).first().total)


def _find_candidate_edges(
    ranked: DataFrame, size: int, min_words: int, section_windows: int
) -> DataFrame:
    """Pair sections with source sections so that each duplicate window has an earlier occurrence in a source.

    Each side of a pair carries the start positions of the ``first`` and ``last`` of those windows.
    """
    partitioner = HashPartitions.for_records(
        ranked.sparkSession, size // _BYTES_PER_WORD
    )

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches):
            yield from partitioner.send(
                _build_window_records(block, min_words, section_windows)
            ).to_batches()

    def link_to_earliest(packed_batches: pa.Table) -> pa.Table:
        return pa.table(
            _find_first_occurrences(
                *unpack_records(packed_batches, 3), section_windows
            )[1],
            _EDGE_COLUMNS,
        )

    # Sort so that blocks are deterministic across task retries.
    windows = (
        ranked.sortWithinPartitions("rank", "doc")
        .select("rank", "text")
        .mapInArrow(hash_windows, PACKED_BATCH_SCHEMA)
    )
    sections = columns(
        section=f"first div {section_windows}",
        source_section=f"source_first div {section_windows}",
    )
    return (
        partitioner.deliver_evenly(windows)
        .applyInArrow(
            link_to_earliest, ", ".join(f"{name} bigint" for name in _EDGE_COLUMNS)
        )
        .groupBy("rank", "source_rank", *sections)
        .agg(
            *columns(first="min(first)", last="max(last)"),
            *columns(source_first="min(source_first)", source_last="max(source_last)"),
        )
    )


def _build_window_records(
    block: pa.RecordBatch, min_words: int, section_windows: int
) -> list[np.ndarray]:
    """Build (hash, rank, start) records for a block's windows.

    Duplicates within the block are linked map-side, so a frequent window shuffles only one record per block. The
    first and last window of each such edge are each emitted as two records that share a synthetic hash.
    """
    texts = HashedTexts.of(block["text"])
    hashes, ends = texts.ngrams(min_words)
    windows = (
        hashes,
        texts.per_word(block["rank"].to_numpy())[ends],
        texts.positions()[ends] - (min_words - 1),
    )
    earliest, (rank, first, last, source_rank, source_first, source_last) = (
        _find_first_occurrences(*windows, section_windows)
    )
    parts = [[field[earliest] for field in windows]]
    for start, source_start in ((first, source_first), (last, source_last)):
        edge_hash = combined_hash([rank, start, source_rank, source_start])
        parts += [[edge_hash, rank, start], [edge_hash, source_rank, source_start]]
    return [np.concatenate(field) for field in zip(*parts, strict=True)]


def _find_first_occurrences(
    hashes: np.ndarray, ranks: np.ndarray, starts: np.ndarray, section_windows: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the index of each hash's first occurrence and the edges from later ones, one per section pair."""
    order = np.argsort(hashes)
    is_first = mark_run_starts(hashes[order])
    is_repeated = ~(is_first & np.roll(is_first, -1))
    repeated = order[is_repeated]
    order[is_repeated] = repeated[
        np.lexsort((starts[repeated], ranks[repeated], hashes[repeated]))
    ]
    earliest = order[is_first]
    later = order[~is_first]
    source = earliest[np.cumsum(is_first)[~is_first] - 1]

    pair_key = (
        ranks[later],
        starts[later] // section_windows,
        ranks[source],
        starts[source] // section_windows,
    )
    pair_order = np.argsort(combined_hash(pair_key))
    group_starts = np.flatnonzero(
        mark_run_starts(*(field[pair_order] for field in pair_key))
    )
    edges = []
    for side in (later[pair_order], source[pair_order]):
        edges += [
            ranks[side[group_starts]],
            *(
                op.reduceat(starts[side], group_starts)
                for op in (np.minimum, np.maximum)
            ),
        ]
    return earliest, edges


def _route_sections(
    ranked: DataFrame, edges: DataFrame, num_shards: int, min_words: int
) -> DataFrame:
    """Extract candidate sections with their source shard (``home``), if any, and the shards to probe (``visits``)."""
    # Co-locate adjacent source sections, since duplicate passages rarely align with section boundaries.
    edges = edges.withColumn(
        "shard",
        expr(f"pmod(xxhash64(source_rank, source_section div 8), {num_shards})"),
    )
    routes = (
        edges.selectExpr(
            "rank", "section", "first", "last", "NULL AS home", "shard AS visit"
        )
        .union(
            edges.selectExpr(
                "source_rank",
                "source_section",
                "source_first",
                "source_last",
                "shard",
                "NULL",
            )
        )
        .groupBy("rank", "section")
        .agg(
            *columns(
                start="min(first)",
                last="max(last)",
                home="max(home)",
                visits="collect_set(visit)",
            )
        )
        .groupBy("rank")
        .agg(
            *columns(
                routes=f"collect_list(struct(start, last + {min_words} AS end, home, visits))"
            )
        )
    )

    def extract_sections(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row in values(batch.to_struct_array()):
            offsets = _word_offsets(row["text"])
            for route in row["routes"]:
                text = row["text"][
                    slice(*offsets.take([route["start"], route["end"]], mode="clip"))
                ]
                yield row["doc"], row["rank"], route["start"], text, route[
                    "home"
                ], route["visits"]

    return flat_map_batches(
        bloom_filter_join(ranked, routes, ["rank"]),
        extract_sections,
        "doc struct<id: bigint, text_hash: bigint>, rank bigint, start bigint, text binary,"
        " home bigint, visits array<bigint>",
    ).distinct()


def _section_key(section: dict) -> tuple[int, int, int]:
    return section["rank"], section["start"], section["doc"]["text_hash"]


def _build_automata(sections: DataFrame) -> DataFrame:
    """Build one automaton per shard over its sections in corpus order, serialized with their keys and offsets."""

    def build_automaton(shard: pa.Table) -> pa.Table:
        sources = sorted(shard.to_pylist(), key=_section_key)
        texts = [[*source["text"].split(), None] for source in sources]
        automaton = SuffixAutomaton.of(word for text in texts for word in text)
        index = [_section_key(source) for source in sources], list(
            accumulate(map(len, texts), initial=0)
        )
        return pa.table(
            {
                "shard": shard["home"][:1],
                "automaton": [serialize_fields((*index, *automaton))],
            }
        )

    sources = sections.filter("home IS NOT NULL").drop("visits")
    return sources.groupBy("home").applyInArrow(
        build_automaton, "shard bigint, automaton binary"
    )


def _build_probe_batches(sections: DataFrame, automata: DataFrame) -> DataFrame:
    """Group the ``sections`` that probe each shard into bounded batches, joined with that shard's ``automaton``."""
    probes = sections.selectExpr(
        "explode(visits) AS shard", "struct(doc, rank, start, text) AS section"
    )
    batch_counts = prepare_lookup(
        probes.groupBy("shard").agg(
            *columns(turns=f"ceil(count(*) / {SECTIONS_PER_VISIT}D)")
        )
    )
    probe_batches = (
        probes.join(batch_counts, "shard")
        .groupBy(
            "shard", expr("pmod(xxhash64(section.doc, section.start), turns) AS turn")
        )
        .agg(*columns(sections="collect_list(section)"))
    )
    automata, metrics = prepare_lookup_with_metrics(
        automata.join(batch_counts, "shard")
    )
    if metrics["broadcast"]:
        return probe_batches.join(automata, "shard").select("sections", "automaton")
    # Salt the join key to avoid skew: joining on shard alone would send all batches of a frequent passage to one task.
    replicas = automata.selectExpr(
        "shard", "explode(sequence(0, turns - 1)) AS turn", "automaton"
    )
    return probe_batches.join(replicas.hint("merge"), ["shard", "turn"]).select(
        "sections", "automaton"
    )


def _find_duplicate_spans(visits: DataFrame, min_words: int) -> DataFrame:
    """Find each section's maximal spans of at least ``min_words`` words that occur earlier in a probed shard."""

    def match_sections(batch: pa.RecordBatch) -> Iterator[tuple]:
        for serialized, probe_sections in zip(
            values(batch["automaton"]), values(batch["sections"]), strict=True
        ):
            source_keys, offsets, *tables = deserialize_fields(serialized)
            automaton = SuffixAutomaton(*tables)
            for section in probe_sections:
                # Limit matches to earlier text, using this section's position or insertion point in the shard.
                index = bisect_left(source_keys, _section_key(section))
                is_source = _section_key(section) in source_keys[index : index + 1]
                limits = count(offsets[index]) if is_source else repeat(offsets[index])
                lengths = automaton.matching_statistics(section["text"].split(), limits)
                for end, (length, next_length) in enumerate(
                    pairwise([*lengths, 0]), section["start"] + 1
                ):
                    if next_length <= length >= min_words:
                        yield section["doc"], end - length, end

    schema = "doc struct<id: bigint, text_hash: bigint>, start bigint, end bigint"
    return flat_map_batches(visits, match_sections, schema)


def _remove_spans(keyed: DataFrame, spans: DataFrame) -> DataFrame:
    span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    result_type = pa.struct([("text", pa.binary()), ("removed", pa.list_(span_type))])

    @arrow_udf(f"struct<text: binary, removed: {_SPANS_SCHEMA}>")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        removed = [
            merge_spans((span["start"], span["end"]) for span in doc_spans or ())
            for doc_spans in values(span_lists)
        ]
        return pa.array(
            zip(map(_remove_word_spans, values(texts), removed), removed, strict=True),
            result_type,
        )

    spans_by_doc = spans.groupBy("doc").agg(
        *columns(spans="collect_set(struct(start, end))")
    )
    affected_text = when(isnotnull("spans"), text_bytes())
    return (
        bloom_filter_join(keyed, spans_by_doc, ["doc"], "left")
        .withColumn("cut", remove_spans_udf(affected_text, "spans"))
        .selectExpr(
            "doc.id AS doc_id",
            "coalesce(string(cut.text), text) AS text",
            "cut.removed",
            "aggregate(cut.removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        )
    )


def _remove_word_spans(
    text: bytes | None, spans: list[tuple[int, int]]
) -> bytes | None:
    """Remove the words in ``spans`` and their trailing whitespace from the text."""
    if not spans:
        return text
    boundaries = [0, *_word_offsets(text)[np.ravel(spans)], len(text)]
    return b"".join(
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )


def _word_offsets(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each word, followed by the text's length."""
    is_space = np.frombuffer((b" " + text).translate(_IS_SPACE) + b"\0", bool)
    is_start = is_space[:-1] > is_space[1:]
    is_start[-1] = True
    return is_start.nonzero()[0]
