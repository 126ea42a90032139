"""Language model scoring with stupid backoff (Brants et al., 2007), implemented as a distributed join.

For each order, the documents' n-grams are exploded, hash-partitioned, aggregated into a co-partitioned count table,
and joined to it. The counts are then shuffled back to the documents, where the scores are summed. No task holds the
full model, and n-grams are pre-aggregated within blocks of documents, so a frequent n-gram emits one record per block.
N-grams are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, monotonically_increasing_id, xxhash64

from fleetjolt.llm.batches import split_text_batches, values
from fleetjolt.llm.corpus import checkpoint_with_metrics, text_bytes
from fleetjolt.llm.parcels import (
    PACKED_BATCH_SCHEMA,
    HashPartitions,
    pack,
    pack_partitions,
    unpack_records,
    unpack,
)
from fleetjolt.llm.words import HashedTexts, mark_run_starts, folded


class _TokenisedCorpus(NamedTuple):
    """A corpus stored as one row per block of tokenised documents."""

    rows: DataFrame
    count: int
    words: int


def score_documents(
    docs: DataFrame,
    reference: DataFrame | None = None,
    order: int = 3,
    discount: float = 0.4,
) -> DataFrame:
    """Score each document using n-gram counts from the whole ``reference`` corpus.

    Without a reference, scoring is leave-one-out: each row is scored against all *other* rows of ``docs``. A row's
    own n-grams then don't count towards its score, but those of duplicate texts and rows do.

    A word's score is the relative frequency of the longest known n-gram ending in it, multiplied by ``discount`` for
    each context word dropped. An out-of-vocabulary word backs off one more step and is given a count of one.
    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    Returns ``doc_id``, ``n_words``, ``n_unknown``, ``log_score`` (the sum of natural logarithms), and the per-word
    ``mean_log_score`` and ``perplexity``. For null or wordless text, the log score is 0 and the last two are null.
    """
    if order < 1 or not 0 < discount <= 1:
        raise ValueError("order must be at least 1, and discount above 0 and at most 1")
    leave_one_out = reference is None
    corpus = _tokenise(docs)
    ref_corpus = corpus if leave_one_out else _tokenise(reference)
    by_ngram = HashPartitions.for_records(
        docs.sparkSession, max(corpus.words, ref_corpus.words)
    )
    by_block = HashPartitions.for_keys(corpus.count)
    total_words = ref_corpus.words

    counts = []
    for n in range(1, order + 1):
        ngrams = _explode_ngrams(corpus, n, by_ngram)
        # With leave-one-out, a singleton n-gram is unseen for the only document containing it, so it can be pruned.
        count_table = (
            _aggregate_ngram_counts(ngrams, 2)
            if leave_one_out
            else _aggregate_ngram_counts(_explode_ngrams(ref_corpus, n, by_ngram), 1)
        )
        counts.append(
            checkpoint_with_metrics(
                _join_ngram_counts(ngrams, count_table, n, by_block)
            )[0]
        )

    def sum_per_document(block: pa.Table, matches: pa.Table) -> pa.Table:
        (row,) = block.to_pylist()
        texts = _unpack_texts(row)
        scores, is_oov = _score_words(
            texts,
            unpack_records(matches, 4)[1:],
            total_words,
            order,
            discount,
            leave_one_out,
        )
        num_docs = len(texts.lengths)
        doc_indices = texts.per_word(np.arange(num_docs))
        return pa.table(
            {
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "n_words": texts.lengths,
                "n_unknown": np.bincount(doc_indices[is_oov], minlength=num_docs),
                "log_score": np.bincount(doc_indices, np.log(scores), num_docs).astype(
                    float
                ),
            }
        )

    return (
        corpus.rows.groupBy("block")
        .cogroup(by_block.deliver(reduce(DataFrame.union, counts)))
        .applyInArrow(
            sum_per_document,
            "doc_id bigint, n_words bigint, n_unknown bigint, log_score double",
        )
        .selectExpr(
            "*",
            "try_divide(log_score, n_words) AS mean_log_score",
            "exp(-mean_log_score) AS perplexity",
        )
    )


def _tokenise(docs: DataFrame) -> _TokenisedCorpus:
    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches):
            texts = HashedTexts.of(
                pa.array(map(folded, values(block["text"])), pa.binary())
            )
            doc_ids = pa.ListArray.from_arrays([0, len(block)], block["doc_id"])
            packed = {name: [pack(field)] for name, field in texts._asdict().items()}
            yield pa.record_batch(
                {"doc_ids": doc_ids, **packed, "words": [len(texts.codes)]}
            )

    blocks = docs.select(
        expr("bigint(doc_id) AS doc_id"), text_bytes().alias("text")
    ).mapInArrow(
        tokenise_batches,
        "doc_ids array<bigint>, vocabulary binary, codes binary, lengths binary, words bigint",
    )
    # The hash is collision-free for integers, and the checkpoint keeps block IDs stable across task retries.
    keyed_blocks = blocks.withColumn("block", xxhash64(monotonically_increasing_id()))
    checkpointed, metrics = checkpoint_with_metrics(
        keyed_blocks, words="coalesce(sum(words), 0)"
    )
    return _TokenisedCorpus(checkpointed, metrics["count"], metrics["words"])


def _unpack_texts(block: dict) -> HashedTexts:
    return HashedTexts(*(unpack(block[field]) for field in HashedTexts._fields))


def _explode_ngrams(
    corpus: _TokenisedCorpus, n: int, by_ngram: HashPartitions
) -> GroupedData:
    """Emit (n-gram, count, block, slot) for each block's distinct n-grams, where slot is the index in hash order."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in values(batch.to_struct_array()):
                ngrams, counts = np.unique(
                    _unpack_texts(row).ngrams(n)[0], return_counts=True
                )
                fields = (
                    ngrams,
                    counts,
                    np.full(len(ngrams), row["block"]),
                    np.arange(len(ngrams)),
                )
                yield from by_ngram.send(fields).to_batches()

    return by_ngram.deliver(
        corpus.rows.drop("doc_ids").mapInArrow(explode, PACKED_BATCH_SCHEMA)
    )


def _aggregate_ngram_counts(exploded: GroupedData, min_count: int) -> GroupedData:
    """Return corpus-wide (n-gram, count) records that meet ``min_count``, sorted within each partition."""

    def sum_counts(packed_batches: pa.Table) -> pa.Table:
        ngrams, counts = unpack_records(packed_batches, 2)
        distinct, inverse = np.unique(ngrams, return_inverse=True)
        totals = np.bincount(inverse, counts).astype(np.int64)
        idx = np.flatnonzero(totals >= min_count)
        return pack_partitions(
            np.full(len(idx), packed_batches["partition"][0].as_py()),
            (distinct[idx], totals[idx]),
        )

    return exploded.applyInArrow(sum_counts, PACKED_BATCH_SCHEMA).groupBy("partition")


def _join_ngram_counts(
    exploded: GroupedData, count_table: GroupedData, n: int, by_block: HashPartitions
) -> DataFrame:
    """Inner join the exploded n-grams to the count table, returning (block, order, slot, count) records."""

    def join_partition(left: pa.Table, right: pa.Table) -> pa.Table:
        ngrams, _, blocks, slots = unpack_records(left, 4)
        known_ngrams, counts = unpack_records(right, 2)
        positions = np.searchsorted(known_ngrams, ngrams)
        matched = np.flatnonzero(positions < len(known_ngrams))
        matched = matched[known_ngrams[positions[matched]] == ngrams[matched]]
        return by_block.send(
            (
                blocks[matched],
                np.full(len(matched), n),
                slots[matched],
                counts[positions[matched]],
            )
        )

    return exploded.cogroup(count_table).applyInArrow(
        join_partition, PACKED_BATCH_SCHEMA
    )


def _score_words(
    texts: HashedTexts,
    matches: list[np.ndarray],
    total_words: int,
    order: int,
    discount: float,
    leave_one_out: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each word's score and out-of-vocabulary flag from a block's (order, slot, count) records."""
    orders, slots, counts = matches
    doc_indices = texts.per_word(np.arange(len(texts.lengths), dtype=np.int32))
    context_counts = texts.per_word(
        np.maximum(total_words - leave_one_out * texts.lengths, 1)
    )
    scores = 1 / context_counts
    for n in range(1, order + 1):
        ngrams, is_ngram_end = texts.ngrams(n)
        hash_order = np.argsort(ngrams)
        slot = np.cumsum(mark_run_starts(ngrams[hash_order])) - 1
        totals = np.bincount(slots[orders == n], counts[orders == n], len(ngrams))[slot]
        is_known = totals > 0
        slot, totals = slot[is_known], totals[is_known]
        # End positions of known n-grams, sorted by n-gram and then by position (and therefore by document).
        positions = (
            np.sort(slot << 32 | np.flatnonzero(is_ngram_end)[hash_order[is_known]])
            & 0xFFFFFFFF
        )
        if leave_one_out:
            in_doc_counts = np.diff(
                np.flatnonzero(mark_run_starts(slot, doc_indices[positions])),
                append=len(positions),
            )
            totals -= np.repeat(in_doc_counts, in_doc_counts)
        ngram_counts = np.zeros(len(doc_indices))
        ngram_counts[positions] = totals
        if n == 1:
            is_oov = ngram_counts == 0
        np.multiply(scores, discount, out=scores, where=is_ngram_end)
        np.divide(ngram_counts, context_counts, out=scores, where=ngram_counts > 0)
        context_counts = np.roll(ngram_counts, 1)
    return scores, is_oov
