"""Topic clustering for an unlabelled corpus: k-means on hashed TF-IDF vectors, fitted on all distinct texts.

A single scan computes hashed term counts, which are weighted by inverse document frequency and projected to a
low-dimensional vector with signed feature hashing (Weinberger et al., 2009). The vectors are quantized to integers, so
their sums are exact and the topics do not depend on how the corpus is partitioned.

Languages share little vocabulary, so clustering them together would only separate the languages. Each language is
clustered separately instead, with clusters numbered by size: topic 0 is the most common topic in that language.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from fleetjolt.llm.batches import split_batch, split_text_batches, values
from fleetjolt.llm.corpus import text_bytes
from fleetjolt.llm.words import combined_hash, folded
from fleetjolt.operators.materialize import prepare_lookup, materialize_with_metrics

NUM_TERMS = 2**15
NUM_DIMENSIONS = 256
NUM_STRATA = 512
"""Languages are hashed into this many strata to bound the model size. Colliding languages share their clusters."""

_KEY_COLUMNS = ["text_hash", "text_size", "stratum"]
_TEXT_METADATA_SCHEMA = "text_hash bigint, text_size int, stratum int, n_words bigint"
_VECTOR_NORM = 127
_BLOCK_BYTES = 2**18
_TERMS_PER_BLOCK = 2**17
_POINTS_PER_TASK = 50_000
_CANDIDATES_PER_TOPIC = 24
_SIGNS = np.random.RandomState(0).choice([-1.0, 1.0], NUM_TERMS)
_PAIR_HASHES = np.random.RandomState(1).randint(2**32, size=2**16, dtype=np.uint32)

Centroids = dict[int, np.ndarray]
"""Maps each stratum to a matrix with one centroid per row."""


@dataclass(frozen=True)
class Topics:
    """K-means topic clustering with up to ``count`` topics per language.

    Fitting stops after ``max_iterations``, or once the explained fraction of the vectors' squared norm improves by
    less than ``tolerance``.
    """

    count: int = 8
    max_iterations: int = 10
    tolerance: float = 1e-3

    def __post_init__(self) -> None:
        if not 1 <= self.count <= 40 or self.max_iterations < 1:
            raise ValueError("count must be from 1 to 40, and max_iterations positive")

    def label(self, docs: DataFrame, language_expr: str = "NULL") -> DataFrame:
        """Return each row as the struct ``row``, with its ``n_words`` and its ``topic`` within ``language_expr``.

        Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Texts that are null or have no
        words get a null topic, and null is treated as a language of its own. Texts are deduplicated per language before
        clustering, so duplicates add no weight. Ties go to the larger topic, and a language with fewer than ``count``
        distinct texts gets fewer topics.
        """
        keyed_df = docs.select(
            struct("*").alias("row"),
            text_bytes().alias("text"),
            expr(
                f"int(pmod(xxhash64(string({language_expr})), {NUM_STRATA})) AS stratum"
            ),
        ).selectExpr(
            "*", "xxhash64(text) AS text_hash", "octet_length(text) AS text_size"
        )
        points = _build_tfidf_vectors(keyed_df.drop("row"))
        centroids = docs.sparkSession.sparkContext.broadcast(
            self._fit(points.filter("n_words > 0"))
        )

        def assign_topics(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                topics = np.zeros(len(batch), np.int32)
                for stratum, row_mask, vectors in _group_by_stratum(batch):
                    if stratum in centroids.value:
                        topics[row_mask] = _find_nearest_centroids(
                            vectors, centroids.value[stratum]
                        )
                is_empty = batch["n_words"].to_numpy() == 0
                yield batch.drop_columns("vector").append_column(
                    "topic", pa.array(topics, mask=is_empty)
                )

        labels = points.mapInArrow(assign_topics, f"{_TEXT_METADATA_SCHEMA}, topic int")
        return keyed_df.join(prepare_lookup(labels), _KEY_COLUMNS).select(
            "row", "n_words", "topic"
        )

    def _fit(self, points: DataFrame) -> Centroids:
        """Run Lloyd's algorithm on all points. Only the initialization uses a sample."""
        centroids, explained = self._start(points), 0.0
        for _ in range(self.max_iterations if centroids else 0):
            prev_explained, (centroids, explained) = explained, self._improved(
                points, centroids
            )
            if explained - prev_explained < self.tolerance:
                break
        return centroids

    def _start(self, points: DataFrame) -> Centroids:
        rank = "row_number() OVER (PARTITION BY stratum ORDER BY text_hash, text_size) AS place"
        candidates = (
            points.selectExpr("*", rank)
            .filter(f"place <= {self.count * _CANDIDATES_PER_TOPIC}")
            .toArrow()
        )
        return {
            stratum: _select_initial_centroids(vectors, self.count)
            for batch in candidates.sort_by("place").combine_chunks().to_batches()
            for stratum, _, vectors in _group_by_stratum(batch)
        }

    def _improved(
        self, points: DataFrame, centroids: Centroids
    ) -> tuple[Centroids, float]:
        """Return the updated centroids, largest cluster first, and the fraction of the squared norm they explain."""
        row_offsets = {
            stratum: idx * self.count for idx, stratum in enumerate(centroids)
        }
        broadcast_centroids = points.sparkSession.sparkContext.broadcast(centroids)

        def accumulate_cluster_totals(
            totals: np.ndarray, batch: pa.RecordBatch
        ) -> None:
            for stratum, _, vectors in _group_by_stratum(batch):
                clusters = _find_nearest_centroids(
                    vectors, broadcast_centroids.value[stratum]
                )
                for cluster in np.unique(clusters):
                    members = vectors[clusters == cluster]
                    totals[row_offsets[stratum] + cluster] += np.append(
                        members.sum(axis=0), len(members)
                    )

        totals = _aggregate_matrix(
            points,
            accumulate_cluster_totals,
            (len(centroids) * self.count, NUM_DIMENSIONS + 1),
        )
        broadcast_centroids.unpersist()
        means, explained = {}, 0.0
        for stratum, clusters in zip(
            centroids, np.split(totals, len(centroids)), strict=True
        ):
            sorted_clusters = clusters[np.argsort(-clusters[:, -1], kind="stable")]
            sums, sizes = np.hsplit(
                sorted_clusters[sorted_clusters[:, -1] > 0], [NUM_DIMENSIONS]
            )
            means[stratum] = sums / sizes
            explained += (sums**2 / sizes).sum()
        return means, explained / (totals[:, -1].sum() * _VECTOR_NORM**2)


def _build_tfidf_vectors(texts: DataFrame) -> DataFrame:
    """Materialize the key, ``n_words`` and int8 TF-IDF ``vector`` of each distinct text."""
    term_counts, corpus_metrics = materialize_with_metrics(
        texts.mapInArrow(
            _count_terms,
            f"{_TEXT_METADATA_SCHEMA}, terms array<smallint>, counts array<tinyint>",
        ),
        texts="count(*)",
    )

    def accumulate_doc_freqs(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        totals += np.bincount(
            batch["terms"].flatten().to_numpy(), minlength=NUM_TERMS
        ).reshape(totals.shape)

    doc_freqs = _aggregate_matrix(
        term_counts.select("terms"),
        accumulate_doc_freqs,
        (NUM_TERMS // NUM_DIMENSIONS, NUM_DIMENSIONS),
    ).ravel()
    signed_idf = _SIGNS * np.log((corpus_metrics["texts"] + 2) / (doc_freqs + 1))

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in split_batch(
                batch, batch["terms"].value_lengths(), _TERMS_PER_BLOCK
            ):
                terms, counts = (
                    block[name].flatten().to_numpy() for name in ("terms", "counts")
                )
                flat_idx = (
                    block["terms"].value_parent_indices().to_numpy() * NUM_DIMENSIONS
                    + terms % NUM_DIMENSIONS
                )
                weights = signed_idf[terms] * np.sqrt(counts, dtype=float)
                vectors = np.bincount(
                    flat_idx, weights, len(block) * NUM_DIMENSIONS
                ).reshape(-1, NUM_DIMENSIONS)
                norms = np.linalg.norm(vectors, axis=1, keepdims=True)
                quantized = np.rint(
                    _VECTOR_NORM * vectors / np.where(norms, norms, 1)
                ).astype(np.int8)
                packed = pa.array(map(bytes, quantized), pa.binary())
                yield block.select([*_KEY_COLUMNS, "n_words"]).append_column(
                    "vector", packed
                )

    distinct_df = term_counts.mapInArrow(
        vectorize, f"{_TEXT_METADATA_SCHEMA}, vector binary"
    ).distinct()
    points, point_metrics = materialize_with_metrics(distinct_df, count="count(*)")
    return points.coalesce(max(math.ceil(point_metrics["count"] / _POINTS_PER_TASK), 1))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the hashed terms in each text, scaling its counts down proportionally if any would overflow int8."""
    for block in split_text_batches(batches, _BLOCK_BYTES):
        words, lengths = _hash_words(block["text"])
        keys, counts = np.unique(
            np.repeat(np.arange(len(block)) * NUM_TERMS, lengths) + words,
            return_counts=True,
        )
        text_idx, terms = np.divmod(keys, NUM_TERMS)
        max_counts = np.full(len(block), np.iinfo(np.int8).max)
        np.maximum.at(max_counts, text_idx, counts)
        scaled = np.ceil(counts * np.iinfo(np.int8).max / max_counts[text_idx])
        offsets = text_idx.searchsorted(np.arange(len(block) + 1)).astype(np.int32)
        yield pa.record_batch(
            {
                **{name: block[name] for name in _KEY_COLUMNS},
                "n_words": lengths,
                "terms": pa.ListArray.from_arrays(offsets, terms.astype(np.int16)),
                "counts": pa.ListArray.from_arrays(offsets, scaled.astype(np.int8)),
            }
        )


def _hash_words(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's term ID, derived from the sum of its byte-pair hashes, and each text's word count."""
    padded_texts = [folded(text) + b" " for text in values(texts)]
    content = np.frombuffer(b"".join([b" ", *padded_texts]), np.uint8)
    in_word = content != ord(" ")
    starts = np.flatnonzero(in_word[1:] > in_word[:-1])
    pair_hashes = (
        _PAIR_HASHES.take(content[:-1].astype(np.uint16) << 8 | content[1:])
        * in_word[1:]
    )
    sums = np.diff(
        np.append(np.uint32(0), pair_hashes.cumsum(dtype=np.uint32))[
            np.append(starts, len(pair_hashes))
        ]
    )
    word_counts = np.diff(starts.searchsorted(np.cumsum([0, *map(len, padded_texts)])))
    return combined_hash([sums.astype(np.int64)]) % NUM_TERMS, word_counts


def _aggregate_matrix(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, int],
) -> np.ndarray:
    """Aggregate batches with ``accumulate`` into one partial matrix per task, then sum those row by row in Spark."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            accumulate(totals, batch)
        nonzero = np.flatnonzero(totals.any(axis=1))
        yield pa.record_batch(
            {
                "line": nonzero,
                "sums": pa.array(list(totals[nonzero]), pa.list_(pa.float64())),
            }
        )

    partial_sums = df.mapInArrow(aggregate_partition, "line bigint, sums array<double>")
    matrix = np.zeros(shape)
    for row_idx, sums in (
        partial_sums.groupBy("line")
        .agg(Summarizer.sum(array_to_vector("sums")))
        .collect()
    ):
        matrix[row_idx] = sums.toArray()
    # Summarizer tracks running means, so its integer sums have floating-point rounding errors.
    return np.rint(matrix)


def _group_by_stratum(
    points: pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each stratum in a batch with its row mask and vectors."""
    strata = points["stratum"].to_numpy()
    vectors = np.frombuffer(
        b"".join(points["vector"].to_numpy(zero_copy_only=False)), np.int8
    ).reshape(-1, NUM_DIMENSIONS)
    for stratum in np.unique(strata).tolist():
        row_mask = strata == stratum
        yield stratum, row_mask, vectors[row_mask].astype(float)


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (centroids**2).sum(axis=1) - 2 * np.einsum("id,cd->ic", vectors, centroids)
    ).argmin(axis=1)


def _select_initial_centroids(candidates: np.ndarray, k: int) -> np.ndarray:
    """Greedily select up to ``k`` candidates to minimize the total squared distance to the nearest selected one."""
    squared_norms = (candidates**2).sum(axis=1)
    distances = squared_norms[:, None] + squared_norms - 2 * candidates @ candidates.T
    selected = []
    min_distances = np.full(len(candidates), np.inf)
    while len(selected) < k and min_distances.any():
        selected.append(np.minimum(distances, min_distances).sum(axis=1).argmin())
        min_distances = np.minimum(min_distances, distances[selected[-1]])
    return candidates[selected]
