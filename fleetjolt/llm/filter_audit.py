"""Audit the overlap between document filters by reporting what each removes under every possible ordering.

Each document gets a bitmask of the filters it fails. Statistics for all orderings are derived from the counts per
mask, so the filters are evaluated on the corpus only once, regardless of the number of orderings.

The duplicate filter compares across documents: it fails a document if one with a smaller id has the same text. Radix
tries compare the full texts. Each input block is first deduplicated locally, so it emits a heavily duplicated text
only once. The remaining texts are range-partitioned by prefix and deduplicated with one trie per shard.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fleetjolt.functions.sql import array_of, columns, literal, alias_expressions
from fleetjolt.llm.batches import BLOCK_BYTES, split_text_batches, values
from fleetjolt.llm.radix_trie import RadixTrie
from fleetjolt.llm.text_ranges import TextRanges
from fleetjolt.operators.materialize import prepare_lookup

_WORDS = r"regexp_extract_all(text, r'\S+', 0)"

HEURISTICS = {
    "A": f"size({_WORDS}) < 100",
    "B": f"100L * size(array_distinct({_WORDS})) < 80L * size({_WORDS})",
    "C": "100L * regexp_count(text, '[A-Z]') > 10L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
}
"""Rules that reject texts that are short, repetitive or heavily uppercase, or that contain certain symbols."""

MAX_FILTERS = 7

_ROW_SCHEMA = "range int, shard int, text binary, doc_id bigint, part string, mask int, copies bigint"
_ROW_BYTES = 256


@dataclass(frozen=True)
class FilterSet:
    """Named ``rules`` (SQL predicates that are true for failing documents) and the name of the duplicate filter.

    Null ``text`` is treated as empty. A document passes a rule that evaluates to null.
    """

    rules: Mapping[str, str]
    copy_filter: str = "E"

    def __post_init__(self) -> None:
        if self.copy_filter in self.rules or len(self.names) > MAX_FILTERS:
            raise ValueError(
                f"there may be up to {MAX_FILTERS} filters, with different names"
            )

    @property
    def names(self) -> list[str]:
        """Filter names in bitmask order, least significant bit first."""
        return [*self.rules, self.copy_filter]

    def masks(self, docs: DataFrame, part: str = "lang") -> DataFrame:
        """Return each document's ``doc_id``, ``part`` (null becomes '') and ``mask`` of failed filters.

        Duplicates are detected across all parts, independently of the other filters. Rows with the same id are not
        flagged as duplicates of each other, and null ids sort last. Identical rows may be collapsed into one, with
        the row count in ``copies``.
        """
        ranges = TextRanges.of(docs)
        duplicate_bit = 1 << len(self.rules)
        row_type = to_arrow_type(DataType.fromDDL(_ROW_SCHEMA))
        failure_bits = [
            f"IF({rule}, {1 << bit}, 0)" for bit, rule in enumerate(self.rules.values())
        ]
        flagged_docs = docs.withColumn(
            "text", expr("coalesce(string(text), '')")
        ).selectExpr(
            "binary(text) AS text",
            "bigint(doc_id) AS doc_id",
            f"coalesce(string({part}), '') AS part",
            f"{' + '.join(['0', *failure_bits])} AS mask",
            "1L AS copies",
        )

        def assign_shards(block: pa.RecordBatch) -> Iterator[tuple]:
            for text, doc_id, *fields in _flag_duplicates([block], duplicate_bit):
                # A known duplicate no longer needs its text and can go to any shard.
                fallback_shard = hash((doc_id or 0, len(block))) % len(ranges.shards), 0
                yield *(
                    fallback_shard if text is None else ranges.place(text)
                ), text, doc_id, *fields

        def flag_block_duplicates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _to_record_batches(
                (
                    row
                    for block in split_text_batches(batches)
                    for row in assign_shards(block)
                ),
                row_type,
            )

        def flag_shard_duplicates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _to_record_batches(
                (
                    (0, 0, None, *fields)
                    for _, *fields in _flag_duplicates(batches, duplicate_bit)
                ),
                row_type,
            )

        sharded_docs = flagged_docs.mapInArrow(flag_block_duplicates, _ROW_SCHEMA)
        return (
            ranges.partitioned(sharded_docs)
            .applyInArrow(flag_shard_duplicates, _ROW_SCHEMA)
            .drop("range", "shard", "text")
        )

    def audit(
        self, docs: DataFrame, labels: DataFrame, part: str = "lang"
    ) -> DataFrame:
        """Return document counts per ``part``, ``filter_order`` and ``step``. Empty input produces no rows.

        - ``kept``: documents remaining after the step.
        - ``removed``: documents removed by the step.
        - ``redundant``: documents that fail the step's filter but were removed earlier.
        - ``unique_fails``: documents that fail only this filter.
        - ``good_lost``, ``toxic_lost``: removed documents with ``quality`` 1 or ``toxic`` 1, respectively, in any of
          their ``labels``.
        - ``shapley``: the filter's total removals over all orderings (its Shapley value times the number of orderings).

        Duplicate rows are counted individually.
        """
        label_aggs = columns(good="bool_or(quality = 1)", toxic="bool_or(toxic = 1)")
        label_lookup = prepare_lookup(
            labels.groupBy("doc_id").agg(*label_aggs).where("good OR toxic")
        )
        count_aggs = columns(
            docs="sum(copies)",
            good="sum(IF(good, copies, 0))",
            toxic="sum(IF(toxic, copies, 0))",
        )
        mask_counts = (
            self.masks(docs, part)
            .join(label_lookup, "doc_id", "left")
            .groupBy("part", "mask")
            .agg(*count_aggs)
            .groupBy("part")
            .agg(*columns(cells="collect_list(struct(mask, docs, good, toxic))"))
        )

        def sum_if(condition: str, value: str = "cell.docs") -> str:
            return f"aggregate(cells, 0L, (sum, cell) -> sum + IF({condition}, {value}, 0))"

        fails_current = "(cell.mask & own) <> 0"
        passes_earlier = "(cell.mask & earlier) = 0"
        orderings = list(permutations(range(len(self.names))))
        ordering_name = f"array_join(transform(bits, other -> {array_of(map(literal, self.names))}[other]), '')"
        metric_exprs = {
            "kept": sum_if("(cell.mask & (earlier | own)) = 0"),
            "removed": sum_if(f"{fails_current} AND {passes_earlier}"),
            "redundant": sum_if(f"{fails_current} AND NOT {passes_earlier}"),
            "unique_fails": sum_if("cell.mask = own"),
            "good_lost": sum_if(f"{fails_current} AND {passes_earlier}", "cell.good"),
            "toxic_lost": sum_if(f"{fails_current} AND {passes_earlier}", "cell.toxic"),
            # Among the filters a document fails, each comes first in the same number of orderings.
            "shapley": sum_if(
                fails_current,
                f"cell.docs * ({len(orderings)} div bit_count(cell.mask))",
            ),
        }
        return (
            mask_counts.selectExpr(
                "*",
                f"explode({array_of(array_of(map(str, ordering)) for ordering in orderings)}) AS bits",
            )
            .selectExpr("*", "posexplode(bits) AS (place, bit)")
            .selectExpr(
                "*",
                "shiftleft(1, bit) AS own",
                "aggregate(slice(bits, 1, place), 0, (mask, other) -> mask | shiftleft(1, other)) AS earlier",
            )
            .selectExpr(
                "part",
                f"{ordering_name} AS filter_order",
                "place + 1 AS step",
                *alias_expressions(metric_exprs),
            )
        )


def _flag_duplicates(
    batches: Iterable[pa.RecordBatch], duplicate_bit: int
) -> Iterator[tuple]:
    """Yield rows as (text, id, part, mask, copies). Duplicates have ``duplicate_bit`` set and None as their text."""
    trie = RadixTrie()
    for batch in batches:
        rows = zip(
            *(batch[name].to_pylist() for name in ("doc_id", "part", "mask")),
            strict=True,
        )
        for text, row, copies in zip(
            values(batch["text"]), rows, batch["copies"].to_pylist(), strict=True
        ):
            rank = math.inf if row[0] is None else row[0]
            duplicates = (
                [(row, copies)]
                if text is None
                else trie.insert(text, rank, row, copies)
            )
            yield from (
                (None, doc_id, part, mask | duplicate_bit, count)
                for (doc_id, part, mask), count in duplicates
            )
    yield from ((text, *row, copies) for text, row, copies in trie.originals())


def _to_record_batches(
    rows: Iterable[tuple], row_type: pa.StructType
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += _ROW_BYTES + len(row[2] or b"")
        if buffer_bytes >= BLOCK_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
