"""A text quality classifier that compares compressed sizes under two Zstandard dictionaries.

One dictionary is trained on good text and one on bad. A text's *margin* is the number of bytes the good dictionary
saves over the bad one, per byte of text. Isotonic regression on held-out labelled texts calibrates it to a probability.

Labels are scarce, so each is used for both training and calibration. Labelled texts are split into folds, and each
fold is scored by a dictionary pair trained on the others. New texts get the mean margin across all pairs, which also
reduces variance.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from statistics import fmean

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, when, xxhash64

from fleetjolt.functions.sql import columns
from fleetjolt.llm.batches import map_texts, values
from fleetjolt.llm.corpus import text_bytes
from fleetjolt.operators.materialize import (
    prepare_lookup,
    materialize,
    materialize_with_metrics,
)

FOLDS = 3
DICTIONARY_BYTES = 256 * 2**10
PIECE_BYTES = 1024
"""Maximum chunk size for compression. Without chunking, a long text would effectively act as its own dictionary."""

PRIOR_BYTES = 100
"""Bytes of typical text used as a smoothing prior, so that a byte or two cannot dominate a short text's margin."""

EVIDENCE_BYTES = 20
"""Number of text bytes over which the base rate's weight in a score decays by a factor of e."""

_LEVEL = 3
_FOLD = f"int(pmod(example, {FOLDS}))"


@dataclass(frozen=True)
class FoldDictionaries:
    """Serialized good and bad dictionaries for each fold, trained with that fold held out."""

    good: Sequence[bytes]
    bad: Sequence[bytes]

    def savings(self, texts: pa.Array) -> Iterator[tuple[list[int], int]]:
        """For each text, yield the bytes saved by each fold's good dictionary over its bad one, and the text size."""
        compressor_pairs = [
            (_create_compressor(good), _create_compressor(bad))
            for good, bad in zip(self.good, self.bad, strict=True)
        ]
        for text in values(texts):
            num_chunks = math.ceil(len(text) / PIECE_BYTES)
            chunks = [
                text[len(text) * i // num_chunks : len(text) * (i + 1) // num_chunks]
                for i in range(num_chunks)
            ]
            yield [
                _compressed_size(bad, chunks) - _compressed_size(good, chunks)
                for good, bad in compressor_pairs
            ], len(text)


@dataclass(frozen=True)
class QualityClassifier:
    """Fitted dictionaries, median margin, calibration curve (``margins`` to ``probabilities``) and base rate."""

    dictionaries: FoldDictionaries
    typical_margin: float = 0.0
    margins: Sequence[float] = (0.0,)
    probabilities: Sequence[float] = (0.5,)
    good_share: float = 0.5

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_labels: int = 10_000,
        max_chunks: int = 6_000,
    ) -> "QualityClassifier":
        """Train on the documents labelled 1 or 0 in ``labels`` (``doc_id``, ``quality``).

        At most ``max_labels`` labels are sampled by hash. All their texts are used for calibration, and each class
        contributes up to ``max_chunks`` chunks to dictionary training; identical texts share a fold. Other label
        values and labels without a matching document are ignored, and duplicate rows count once. With no calibration
        data, every text scores 0.5.
        """
        valid_labels = labels.filter("quality IN (0, 1)").select(
            "doc_id", expr("quality = 1 AS good")
        )
        valid_labels = valid_labels.join(
            docs.select("doc_id").distinct(), "doc_id", "left_semi"
        ).distinct()
        sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "good").limit(
            max_labels
        )
        labelled = docs.select("doc_id", text_bytes().alias("text")).join(
            broadcast(sampled_labels), "doc_id"
        )
        examples = materialize(
            labelled.selectExpr("text", "good", "xxhash64(text) AS example").distinct()
        )

        training_examples = materialize(_remove_boilerplate(examples))
        dictionaries = FoldDictionaries(
            *(
                _train_fold_dictionaries(
                    training_examples.filter(condition), max_chunks
                )
                for condition in ("good", "NOT good")
            )
        )
        savings = map_texts(
            "text", dictionaries.savings, "struct<saved: array<bigint>, size: bigint>"
        )
        scored, metrics = materialize_with_metrics(
            examples.withColumn("found", savings).selectExpr(
                "good", f"found.saved[{_FOLD}] AS saved", "found.size"
            ),
            good="count_if(good)",
            bad="count_if(NOT good)",
            typical="coalesce(median(try_divide(saved, size)), 0)",
        )
        if not metrics["good"] + metrics["bad"]:
            return cls(dictionaries)
        # Use Platt's smoothed targets to avoid overconfidence on small samples.
        label = when(col("good"), 1 - 1 / (metrics["good"] + 2)).otherwise(
            1 / (metrics["bad"] + 2)
        )
        margin = _smoothed_margin(col("saved"), col("size"), metrics["typical"])
        model = IsotonicRegression().fit(
            scored.select(label.alias("label"), margin.alias("features")).coalesce(1)
        )
        good_share = (metrics["good"] + 1) / (metrics["good"] + metrics["bad"] + 2)
        return cls(
            dictionaries,
            metrics["typical"],
            model.boundaries.tolist(),
            model.predictions.tolist(),
            good_share,
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is good, using the full text and no other features.

        Null or empty texts score the base rate: the fraction of labelled texts that are good.
        """

        def score_batch(texts: pa.Array) -> np.ndarray:
            savings = list(self.dictionaries.savings(texts))
            margins = [
                _smoothed_margin(fmean(bytes_saved), size, self.typical_margin)
                for bytes_saved, size in savings
            ]
            prior_weight = np.exp([-size / EVIDENCE_BYTES for _, size in savings])
            return prior_weight * self.good_share + (1 - prior_weight) * np.interp(
                margins, self.margins, self.probabilities
            )

        return map_texts(text, score_batch, "double")

    def keep(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Keep the rows with non-blank text and a score of at least ``threshold``."""
        return docs.filter(r"string(text) RLIKE r'\S'").filter(
            self.score() >= threshold
        )


def _smoothed_margin[Number: (float, Column)](
    bytes_saved: Number, size: Number, typical_margin: float
) -> Number:
    return (bytes_saved + typical_margin * PRIOR_BYTES) / (size + PRIOR_BYTES)


def _remove_boilerplate(examples: DataFrame) -> DataFrame:
    """Remove lines that appear in more than one text.

    Boilerplate occurs in both good and bad text, and would inflate the savings of whichever dictionary included it.
    """
    lines = examples.selectExpr(
        "good", "example", r"posexplode(split(string(text), '\n')) AS (place, line)"
    )
    boilerplate = (
        lines.groupBy("line")
        .agg(*columns(shared="min(example) < max(example)"))
        .filter("shared")
    )
    return (
        lines.join(prepare_lookup(boilerplate), "line", "left_anti")
        .groupBy("good", "example")
        .agg(
            *columns(
                text=r"binary(array_join(sort_array(collect_list(struct(place, line))).line, '\n'))"
            )
        )
    )


def _train_fold_dictionaries(examples: DataFrame, max_chunks: int) -> list[bytes]:
    """Train one dictionary per fold on chunks sampled uniformly from the full texts of the other folds."""
    starts_expr = f"explode(sequence(1, octet_length(text), {PIECE_BYTES})) AS start"
    chunks = examples.filter("octet_length(text) > 0").selectExpr("*", starts_expr)
    chunks = chunks.selectExpr(
        f"{_FOLD} AS fold", f"substring(text, start, {PIECE_BYTES}) AS piece"
    )
    samples = chunks.orderBy(xxhash64("piece"), "fold").limit(max_chunks).collect()
    return [
        _train_dictionary([bytes(row.piece) for row in samples if row.fold != fold])
        for fold in range(FOLDS)
    ]


def _train_dictionary(samples: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=8, level=_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data: fall back to using the raw samples as the dictionary.
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        _LEVEL, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
    )


def _compressed_size(compressor: zstandard.ZstdCompressor, chunks: list[bytes]) -> int:
    return sum(map(len, map(compressor.compress, chunks)))
