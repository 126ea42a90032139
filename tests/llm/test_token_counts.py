"""Tests for token counts against exhaustive segmentation and an independent unigram tokenizer."""

import os

import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from fleetjolt.llm import queries
from fleetjolt.llm.token_counts import Segmenter, UnigramModel, count_tokens
from tests.comparing import assert_same_rows
from tests.llm.builders import make_documents, get_physical_plan

PIECES = {
    " ": -2.0,
    "a": -3.0,
    "b": -3.0,
    " a": -4.0,
    "ab": -6.0,
    "bab": -5.0,
    "abba": -20.0,
}
UNKNOWN_TOKEN_SCORE = -30.0


def enumerate_segmentations(text):
    """Return the cost and token count of every possible segmentation of the text."""
    if not text:
        return [(0.0, 0)]
    prefixes = [
        (piece, -score, 1) for piece, score in PIECES.items() if text.startswith(piece)
    ]
    if text[0] not in PIECES:
        prefixes.append(
            (
                text[0],
                -UNKNOWN_TOKEN_SCORE * len(text[0].encode()),
                len(text[0].encode()),
            )
        )
    return [
        (cost + suffix_cost, n + suffix_n)
        for prefix, cost, n in prefixes
        for suffix_cost, suffix_n in enumerate_segmentations(text[len(prefix) :])
    ]


@given(st.lists(st.text(" abé\0😀", max_size=9), max_size=20))
def test_trie_finds_most_likely_segmentation_and_breaks_ties_by_fewest_tokens(
    pre_tokens,
):
    costs, token_counts = Segmenter(UnigramModel(PIECES)).terminals(pre_tokens)
    assert list(zip(costs / 2**20, token_counts, strict=True)) == [
        min(enumerate_segmentations(word)) for word in pre_tokens
    ]


def test_shared_prefix_is_scored_once():
    forward_scores, _ = Segmenter(UnigramModel(PIECES)).trie(
        ["abab", "abba", "ab", "abab"]
    )
    assert len(forward_scores) == len({"", "a", "ab", "aba", "abab", "abb", "abba"})


def test_handles_edge_cases_and_long_texts(spark):
    rows = [
        (1, "ab a"),
        (1, "ab a"),
        (2, None),
        (3, ""),
        (None, "é\n"),
        (4, "bab" * 50_000),
        (5, "a " * 200_000),
    ]
    counts_df = count_tokens(make_documents(spark, rows), UnigramModel(PIECES))
    assert "Exchange" not in get_physical_plan(counts_df)
    assert_same_rows(
        counts_df.collect(),
        [
            *[(1, 2, 3, -11.0)] * 2,
            (2, 0, 0, 0.0),
            (3, 0, 0, 0.0),
            (None, 2, 4, -92.0),
            (4, 1, 50_001, -250_002.0),
            (5, 200_001, 200_001, -800_002.0),
        ],
    )
    assert (
        count_tokens(
            make_documents(spark, ["é"]), UnigramModel(PIECES, byte_fallback=False)
        )
        .first()
        .n_tokens
        == 2
    )
    assert count_tokens(make_documents(spark, []), UnigramModel(PIECES)).collect() == []


def test_sample_token_counts_match_reference_tokenizer(spark, samples):
    data_dir = str(samples / "sf0.001")
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    pieces = list(UnigramModel.from_sentencepiece(model_path).log_probabilities.items())
    reserved_pieces = [
        ("<unk>", -99.0),
        *((f"<0x{byte:02X}>", -99.0) for byte in range(256)),
    ]
    reference_tokenizer = Tokenizer(
        models.Unigram(reserved_pieces + pieces, unk_id=0, byte_fallback=True)
    )
    texts = dict(
        queries.table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )

    counts = dict(
        queries.unigram_token_counts(spark, data_dir)
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert counts == {
        doc_id: len(reference_tokenizer.encode(f" {text}"))
        for doc_id, text in texts.items()
    }
    sentencepiece_total = sum(
        map(
            len,
            SentencePieceProcessor(model_file=model_path).encode(list(texts.values())),
        )
    )
    assert sum(counts.values()) == pytest.approx(sentencepiece_total, rel=0.08)
