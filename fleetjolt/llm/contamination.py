"""Detect benchmark contamination with a prefix-filtered set similarity join (Chaudhuri et al., 2006; Xiao et al., 2008).

Benchmark items are split into sliding windows, each represented as a set of word shingles with their offsets. A
document span that shares t of a window's m shingles must contain one of its m - t + 1 rarest, so only that prefix is
joined. Length and positional filters prune the candidates, and the rest are verified against the exact shingle text.

The corpus is read once and its text is not shuffled. The implementation uses only Spark SQL.
"""

import string
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from fleetjolt.functions.sql import array_of, columns, named_struct, inline_structs
from fleetjolt.llm.corpus import DOCUMENT_KEY, exclude_documents
from fleetjolt.operators.materialize import (
    prepare_lookup,
    materialize,
    materialize_with_metrics,
)

BLOOM_FILTER_BLOCKS = 2**20
"""Maximum number of rows in the broadcast Bloom filter. A larger benchmark only raises the false positive rate."""

# lower() would also change non-ASCII letters, and translate() takes twice as long.
_LOWERCASE_TEXT = reduce(
    lambda acc, char: f"replace({acc}, '{char}', '{char.lower()}')",
    string.ascii_uppercase,
    "string(text)",
)
_WORDS = rf"regexp_extract_all(coalesce({_LOWERCASE_TEXT}, ''), r'[a-z0-9\x{{80}}-\x{{10FFFF}}]+', 0)"
_BLOOM_BLOCK_INDEX = f"hash & {BLOOM_FILTER_BLOCKS - 1}"
_BLOOM_BIT_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in (32, 38, 44)
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    shingle_words: int = 5,
    containment: float = 1.0,
    min_share: float = 0.05,
) -> DataFrame:
    """Report how much of each document overlaps with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the entire item if it is shorter. It matches a document span of
    the same length that has at least ``containment`` of its shingles at the same offsets; the default requires an
    exact match. Items with null text or no words produce no windows, and duplicate items count once. Items with a
    null id contribute matched words but are omitted from ``item_ids``.

    Returns ``doc_id``, ``n_words``, ``spans`` (half-open ranges of matched word positions), ``n_hit`` (the number of
    matched words), ``item_ids`` (sorted ids of the items with a matching window) and ``contaminated`` (true if the
    document has a match and at least ``min_share`` of its words are matched).
    """
    return _build_contamination_report(
        docs, benchmark, window_words, shingle_words, containment, min_share
    ).drop("doc")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    shingle_words: int = 5,
    containment: float = 1.0,
    min_share: float = 0.05,
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` does not flag as contaminated."""
    report = _build_contamination_report(
        docs, benchmark, window_words, shingle_words, containment, min_share
    )
    return exclude_documents(docs, report.filter("contaminated"))


def _build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shingle_words: int,
    containment: float,
    min_share: float,
) -> DataFrame:
    if min(window_words, shingle_words) < 1 or not 0 < containment <= 1:
        raise ValueError(
            "window_words and shingle_words must be positive, and containment above 0 and at most 1"
        )
    item_windows = _build_benchmark_windows(benchmark, window_words)
    window_shingles, metrics = materialize_with_metrics(
        _build_window_shingles(item_windows, shingle_words, containment),
        widths="sort_array(collect_set(width))",
    )
    doc_shingles = materialize(
        _scan(docs, window_shingles, metrics["widths"] or [shingle_words])
    )
    postings = materialize(
        _build_postings(
            doc_shingles, window_shingles, max(window_words - shingle_words, 1)
        )
    )
    occurrences = materialize(
        _verify_candidates(
            _find_candidates(
                postings, _select_prefix_shingles(window_shingles, postings)
            ),
            postings,
        )
    )

    matched_items = (
        occurrences.join(prepare_lookup(item_windows), "phrase")
        .groupBy("doc")
        .agg(*columns(item_ids="sort_array(collect_set(item_id))"))
    )
    return (
        doc_shingles.filter("opens")
        .join(
            prepare_lookup(
                _merge_occurrence_spans(occurrences).join(matched_items, "doc")
            ),
            "doc",
            "left",
        )
        .selectExpr(
            "doc",
            "doc.id AS doc_id",
            "bigint(n_words) AS n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(spans, array()) AS spans",
            "coalesce(item_ids, array()) AS item_ids",
            f"(n_hit >= {_min_count_for_fraction('n_words', min_share)}) IS TRUE AS contaminated",
        )
    )


def _min_count_for_fraction(total: str, fraction: float) -> str:
    """Build SQL for ``ceil(total * fraction)``, using integer arithmetic to avoid rounding error."""
    ratio = Fraction(fraction).limit_denominator()
    return f"({total} * {ratio.numerator}L + {ratio.denominator - 1}) div {ratio.denominator}"


def _phrase(start: str, length: str, words: str = "words") -> str:
    return f"concat_ws(' ', slice({words}, {start} + 1, {length}))"


def _phrase_hash(start: str, widths: list[int]) -> str:
    """Build SQL that hashes ``width`` words beginning at ``start`` without concatenating them."""
    branches = (
        f"WHEN {width} THEN xxhash64({', '.join(f'get(words, {start} + {offset})' for offset in range(width))})"
        for width in widths
    )
    return f"CASE width {' '.join(branches)} END"


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    return (
        benchmark.selectExpr(
            inline_structs([named_struct(item_id="item_id", words=_WORDS)])
        )
        .filter("size(words) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(size(words) - {window_words}, 0))) AS start",
        )
        .selectExpr("item_id", f"{_phrase('start', str(window_words))} AS phrase")
        .distinct()
    )


def _build_window_shingles(
    item_windows: DataFrame, shingle_words: int, containment: float
) -> DataFrame:
    """Explode distinct windows into shingles, with word count ``length``, shingle count ``size`` and threshold ``needed``."""
    return (
        item_windows.select("phrase")
        .distinct()
        .selectExpr("phrase", "split(phrase, ' ') AS words")
        .selectExpr(
            "*",
            "size(words) AS length",
            f"least(size(words), {shingle_words}) AS width",
        )
        .selectExpr("*", "length - width + 1 AS size")
        .selectExpr(
            "*",
            f"{_min_count_for_fraction('size', containment)} AS needed",
            "explode(sequence(0, size - 1)) AS offset",
        )
        .selectExpr("* EXCEPT (words)", f"{_phrase('offset', 'width')} AS shingle")
    )


def _scan(docs: DataFrame, window_shingles: DataFrame, widths: list[int]) -> DataFrame:
    """Return document shingles that pass the benchmark's Bloom filter, plus one row flagged ``opens`` per input row."""
    bloom_filter = (
        window_shingles.selectExpr("split(shingle, ' ') AS words", "width")
        .selectExpr(f"{_phrase_hash('0', widths)} AS hash")
        .groupBy(expr(f"{_BLOOM_BLOCK_INDEX} AS cell"))
        .agg(*columns(known=f"bit_or({_BLOOM_BIT_MASK})"))
    )
    return (
        docs.selectExpr(inline_structs([named_struct(doc=DOCUMENT_KEY, words=_WORDS)]))
        .selectExpr("*", f"explode({array_of(map(str, widths))}) AS width")
        .selectExpr(
            "*", "explode(sequence(0, greatest(size(words) - width, 0))) AS position"
        )
        .selectExpr(
            "*",
            f"{_phrase_hash('position', widths)} AS hash",
            f"position = 0 AND width = {widths[0]} AS opens",
        )
        .join(broadcast(bloom_filter), expr(f"cell = {_BLOOM_BLOCK_INDEX}"), "left")
        .filter(f"opens OR (~known & ({_BLOOM_BIT_MASK})) = 0")
        .selectExpr(
            "doc",
            "size(words) AS n_words",
            "opens",
            "position",
            "width",
            f"{_phrase('position', 'width')} AS shingle",
        )
    )


def _build_postings(
    doc_shingles: DataFrame, window_shingles: DataFrame, max_distance: int
) -> DataFrame:
    """Locate benchmark shingles in documents and count the other matches within ``max_distance`` words on each side."""
    count_template = "count(*) OVER (PARTITION BY doc, width ORDER BY position RANGE BETWEEN {} AND {})"
    # Deduplicate before the join. Doing so afterwards would rely on its partitioning and keep a hot shingle in one task.
    return (
        doc_shingles.drop("opens")
        .distinct()
        .join(
            prepare_lookup(window_shingles.select("shingle", "width").distinct()),
            ["shingle", "width"],
            "left_semi",
        )
        .selectExpr(
            "* EXCEPT (width)",
            f"{count_template.format(f'{max_distance} PRECEDING', '1 PRECEDING')} AS before",
            f"{count_template.format('1 FOLLOWING', f'{max_distance} FOLLOWING')} AS after",
        )
    )


def _select_prefix_shingles(
    window_shingles: DataFrame, postings: DataFrame
) -> DataFrame:
    """Select each window's rarest shingles in the corpus, just enough that every match must contain one."""
    frequencies = postings.groupBy("shingle").agg(*columns(frequency="count(*)"))
    rarity_rank = "row_number() OVER (PARTITION BY phrase ORDER BY frequency NULLS FIRST, shingle, offset)"
    return (
        window_shingles.join(prepare_lookup(frequencies), "shingle", "left")
        .selectExpr("*", f"{rarity_rank} AS rarity")
        .filter("rarity <= size - needed + 1 AND frequency IS NOT NULL")
        .drop("rarity", "frequency")
    )


def _find_candidates(postings: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Find candidate window start positions that pass the length and positional filters."""
    return (
        postings.join(prepare_lookup(prefixes), "shingle")
        .withColumn("start", expr("position - offset"))
        .filter("length <= n_words AND start BETWEEN 0 AND n_words - length")
        .filter("least(before, offset) + 1 + least(after, size - 1 - offset) >= needed")
        .select("doc", "start", "phrase", "length", "width", "size", "needed")
        .distinct()
    )


def _verify_candidates(candidates: DataFrame, postings: DataFrame) -> DataFrame:
    """Keep candidates where the document matches the required number of the window's shingles."""
    expected_shingles = candidates.selectExpr(
        "*", "explode(sequence(0, size - 1)) AS offset"
    ).selectExpr(
        "*",
        "start + offset AS position",
        f"""{_phrase("offset", "width", "split(phrase, ' ')")} AS shingle""",
    )
    return (
        expected_shingles.join(
            postings.hint("merge"), ["doc", "position", "shingle"], "left_semi"
        )
        .groupBy("doc", "start", "phrase", "length", "needed")
        .count()
        .filter("count >= needed")
        .selectExpr("doc", "phrase", "start", "start + length AS end")
    )


def _merge_occurrence_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each document's occurrences into disjoint ``spans``."""
    window_spec_prefix = (
        "PARTITION BY doc ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    return (
        occurrences.selectExpr(
            "doc",
            "start",
            "end",
            f"max(end) OVER ({window_spec_prefix} 1 PRECEDING) AS reached",
        )
        .selectExpr(
            "*",
            f"count_if(start > reached) OVER ({window_spec_prefix} CURRENT ROW) AS span",
        )
        .groupBy("doc", "span")
        .agg(*columns(start="min(start)", end="max(end)"))
        .groupBy("doc")
        .agg(
            *columns(
                n_hit="sum(end - start)",
                spans="sort_array(collect_list(struct(start, end)))",
            )
        )
    )
