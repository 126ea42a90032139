"""Tests for the quality classifier on held-out documents and edge cases."""

from dataclasses import astuple
from statistics import fmean

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import expr

from fleetjolt.llm import queries
from fleetjolt.llm.quality import FOLDS, QualityClassifier
from tests.llm.builders import make_documents, make_prose


def make_low_quality_text(seed, num_words):
    # Deliberately corrupt the text to create a negative example.
    return (
        make_prose(seed, num_words).upper().replace(" ", "!! ")
        if seed % 2
        else make_prose(seed, num_words).replace(" ", " | ### ")
    )


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int").selectExpr(
        "*", "'x' AS text", "1 AS good"
    )


def score_texts(spark, classifier, texts):
    return [
        row[1]
        for row in sorted(
            make_documents(spark, texts).select("doc_id", classifier.score()).collect()
        )
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (i, make_prose(i, 200) if i % 3 else make_low_quality_text(i, 200))
        for i in range(150)
    ]
    edge_case_rows = [(200, None), (201, ""), (None, "no id"), rows[1]]
    edge_case_labels = [(200, 1), (201, None), (None, 0), (1, 1), (2, 7), (999, 0)]
    labels_df = make_labels(
        spark, [(i, int(i % 3 > 0)) for i in range(150)] + edge_case_labels
    )
    return QualityClassifier.fit(
        make_documents(spark, rows + edge_case_rows), labels_df
    )


def test_filters_unseen_texts_by_quality_and_preserves_columns(spark, classifier):
    docs = make_documents(
        spark,
        [
            make_prose(i, 150) if i < 1010 else make_low_quality_text(i, 150)
            for i in range(1000, 1020)
        ],
    )
    filtered_df = classifier.keep(docs, 0.7)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(10))
    assert classifier.keep(make_documents(spark, []), 0.7).collect() == []


def test_long_text_is_scored_without_truncation(spark, classifier):
    clean_score, corrupted_score = score_texts(
        spark,
        classifier,
        [
            make_prose(1000, 100_000),
            f"{make_prose(1000, 20_000)} {make_low_quality_text(1001, 200_000)}",
        ],
    )
    assert corrupted_score < 0.3 and clean_score > 0.9


def test_blank_texts_score_base_rate_and_identical_texts_score_equally(
    spark, classifier
):
    null, empty, blank, original, duplicate = score_texts(
        spark,
        classifier,
        [
            None,
            "",
            "  ",
            make_low_quality_text(1000, 50),
            make_low_quality_text(1000, 50),
        ],
    )
    assert null == empty == pytest.approx(2 / 3, abs=0.01) and blank == pytest.approx(
        empty, abs=0.07
    )
    assert 0 < original == duplicate < 0.7
    assert classifier.keep(make_documents(spark, [None, "", " \n", "a"]), 0).select(
        "text"
    ).collect() == [("a",)]


def test_scores_match_zstandard_reference(spark, classifier):
    def get_compressed_size(chunks: list[bytes], dictionary: bytes) -> int:
        compressor = zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
        )
        return sum(len(compressor.compress(chunk)) for chunk in chunks)

    def compute_reference_score(text: bytes) -> float:
        chunks = [text[start : start + 1024] for start in range(0, len(text), 1024)]
        good_size, bad_size = (
            fmean(get_compressed_size(chunks, dictionary) for dictionary in class_dicts)
            for class_dicts in astuple(classifier.dictionaries)
        )
        margin = (bad_size - good_size + 100 * classifier.typical_margin) / (
            len(text) + 100
        )
        probability = np.interp(margin, classifier.margins, classifier.probabilities)
        return probability + (classifier.good_share - probability) * np.exp(
            -len(text) / 20
        )

    full_texts = [
        text.encode("ascii", "ignore")
        for text in (
            make_prose(1000, 900),
            make_low_quality_text(1000, 900),
            make_low_quality_text(1001, 900),
        )
    ]
    texts = [text[:length] for text in full_texts for length in (3, 30, 300, 3 * 1024)]
    assert score_texts(
        spark, classifier, [text.decode() for text in texts]
    ) == pytest.approx(list(map(compute_reference_score, texts)))


def test_fit_handles_insufficient_labels(spark):
    docs = make_documents(spark, [make_prose(i, 5) for i in range(8)])
    assert score_texts(
        spark, QualityClassifier.fit(docs, make_labels(spark, [])), ["a", None]
    ) == [0.5, 0.5]
    positive_only_model = QualityClassifier.fit(
        docs, make_labels(spark, [(i, 1) for i in range(8)])
    )
    assert all(
        0.5 < score < 1
        for score in score_texts(spark, positive_only_model, ["a", None])
    )


def test_each_labelled_text_is_held_out_of_exactly_one_fold(spark):
    texts = [make_prose(i, 5) for i in range(4)]
    model = QualityClassifier.fit(
        make_documents(spark, texts), make_labels(spark, [(i, 1) for i in range(4)])
    )
    assert [
        sum(text.encode() in dictionary for dictionary in model.dictionaries.good)
        for text in texts
    ] == [FOLDS - 1] * 4


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_held_out_accuracy_and_calibration_on_sample_data(spark, samples, size):
    data_dir = str(samples / size)
    labelled_df = queries.table(spark, data_dir, "labels").join(
        queries.table(spark, data_dir, "documents"), "doc_id"
    )
    held_out = (
        queries.quality_scores(spark, data_dir)
        .where("held_out")
        .join(labelled_df, "doc_id")
        .toPandas()
    )
    assert (held_out.predicted == held_out.quality).mean() > 0.97
    assert held_out[held_out.quality == 1].predicted.mean() > 0.98
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.02
    short_docs = held_out[held_out.n_chars <= 60]
    assert abs((short_docs.score - short_docs.quality).sum()) <= 3 * np.sqrt(
        (short_docs.score * (1 - short_docs.score)).sum()
    )


def test_held_out_labels_do_not_leak_into_training(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.01")
    docs, labels_df = (
        queries.table(spark, data_dir, name) for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "quality", expr(f"IF({queries.HOLDOUT_CONDITION}, 1 - quality, quality)")
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert queries.fit_quality(
        spark, docs.repartition(5), str(tmp_path)
    ) == queries.fit_quality(spark, docs, data_dir)
