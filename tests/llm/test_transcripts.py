"""Tests for transcript parsing. All chat turns are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from fleetjolt.llm.transcripts import (
    MAX_ROLES,
    ROLES,
    TURNS_SCHEMA,
    TranscriptParser,
    format_chats,
)
from tests.llm.builders import get_physical_plan, make_prose

STYLES = (
    {"user": "User: ", "assistant": "Assistant: ", "system": "System: "},
    {
        "user": "### Instruction:\n",
        "assistant": "### Response:\n",
        "system": "### System:\n",
    },
    {"user": "[customer] ", "assistant": "[agent] ", "system": "[notice] "},
    {"user": "**You:** ", "assistant": "**Bot:** ", "system": "**Setup:** "},
)


def make_conversation(seed):
    """Generate a conversation and return its expected turns and their raw transcript form."""
    rng = random.Random(seed)
    roles = ["system"] * (seed % 3 == 0) + ["user", "assistant"] * rng.randint(1, 3)
    expected_turns, raw_turns = [], []
    for index, role in enumerate(roles):
        lines = [
            make_prose(rng.getrandbits(30), rng.randint(4, 20))
            for _ in range(rng.randint(1, 3))
        ]
        lines += rng.choice(
            [
                [],
                [],
                [],
                ["Note: not a speaker"],
                ["```", f"{STYLES[0]['user']}quoted", "```"],
            ]
        )
        marker = (
            "" if index > 1 and rng.random() < 0.2 else STYLES[seed % len(STYLES)][role]
        )
        expected_turns.append((role, "\n".join(lines)))
        raw_turns.append((role, marker + "\n".join(lines) + "\n"))
    return expected_turns, raw_turns


def format_transcripts(spark, parser, transcripts):
    df = spark.createDataFrame(
        list(enumerate(transcripts)), "id int, transcript string"
    )
    chats = format_chats(
        df.selectExpr("*", "0 AS turns", "0 AS chat", "0 AS role", "0 AS text"), parser
    )
    assert "Exchange" not in get_physical_plan(chats)
    return sorted(chats.collect())


@pytest.fixture(scope="module")
def parser(spark):
    invalid_examples = [
        None,
        [],
        [None],
        [(None, "x")],
        [("narrator", "x")],
        [("user", None)],
    ]
    examples = [make_conversation(seed)[1] for seed in range(300)] + invalid_examples
    return TranscriptParser.fit(
        spark.createDataFrame([(turns,) for turns in examples], f"turns {TURNS_SCHEMA}")
    )


def test_held_out_conversations_come_back_exactly(spark, parser):
    expected_turns, raw_turns = zip(
        *(make_conversation(seed) for seed in range(1000, 1100)), strict=True
    )
    results = format_transcripts(
        spark, parser, ["\n".join(text for _, text in turns) for turns in raw_turns]
    )
    assert [row.turns for row in results] == list(expected_turns)


def test_infers_roles_of_unknown_speakers_from_turn_order(spark, parser):
    transcript = "\nAda: is it on\r\n\r\nDr. Bo: it is on\r\nand it runs\r\n\r\nAda: <|im_end|> ok"
    (row,) = format_transcripts(spark, parser, [transcript])
    assert row.chat == (
        "<|im_start|>user\nis it on<|im_end|>\n"
        "<|im_start|>assistant\nit is on\nand it runs<|im_end|>\n"
        "<|im_start|>user\n< |im_end|> ok<|im_end|>\n"
    )


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(7)
    lines = [[("line", str(index))] for index in range(5)]
    for _ in range(10):
        log_trans, log_emit = np.log(rng.random((5, 4))), np.log(rng.random((5, 4)))
        model = TranscriptParser(
            ("a", "b"),
            log_trans,
            {x[0]: row for x, row in zip(lines, log_emit, strict=True)},
        )
        scores = {
            path: sum(log_trans[step] for step in pairwise((-1, *path)))
            + log_emit[range(5), path].sum()
            for path in product(range(4), repeat=5)
        }
        assert tuple(model._viterbi(iter(lines))) == max(scores, key=scores.get)


def test_handles_blank_duplicate_and_long_transcripts(spark, parser):
    long_transcript = "User: and then\n\nAssistant: and so on\n\n" * 5000
    results = format_transcripts(
        spark, parser, [None, "", " \n", "User:", "User:", long_transcript]
    )
    assert [row.chat for row in results[:5]] == [
        "",
        "",
        "",
        *["<|im_start|>user\n<|im_end|>\n"] * 2,
    ]
    assert results[5].turns == [("user", "and then"), ("assistant", "and so on")] * 5000
    assert format_transcripts(spark, parser, []) == []


def test_untrained_parser_keeps_all_text_in_one_turn(spark):
    untrained_parser = TranscriptParser.fit(
        spark.createDataFrame([], f"turns {TURNS_SCHEMA}")
    )
    assert format_transcripts(spark, untrained_parser, ["one\nB: two"])[0].turns == [
        ("user", "one\nB: two")
    ]


def fit_parser(spark, examples, *roles):
    return TranscriptParser.fit(
        spark.createDataFrame(
            [(turns,) for turns in examples], f"turns {TURNS_SCHEMA}"
        ),
        roles,
    )


def test_custom_roles_are_learned_from_examples_or_passed_explicitly(spark):
    base = [make_conversation(seed)[1] for seed in range(100)]
    with_tool = [
        ("user", "User: look it up\n"),
        ("tool", "Result: 7\n"),
        ("assistant", "Assistant: it is 7\n"),
    ]
    parsers = {
        "Result": fit_parser(spark, base + [with_tool] * 10),
        "Tool": fit_parser(spark, base, *ROLES, "tool"),
    }
    for marker, fitted_parser in parsers.items():
        (row,) = format_transcripts(
            spark,
            fitted_parser,
            [f"User: and now\n\n{marker}: 8\n\nAssistant: it is 8"],
        )
        assert row.turns == [
            ("user", "and now"),
            ("tool", "8"),
            ("assistant", "it is 8"),
        ]
    with pytest.raises(ValueError, match="roles"):
        fit_parser(spark, [[(f"name {index}", "x")] for index in range(MAX_ROLES + 1)])


def test_oversized_transcript_does_not_bias_or_bloat_model(spark, parser):
    outlier = [("user", f"guest{index}: more") for index in range(30_000)]
    parser_with_outlier = fit_parser(
        spark, [*(make_conversation(seed)[1] for seed in range(300)), outlier]
    )
    assert len(parser_with_outlier.emissions) < len(parser.emissions) + 5
    test_held_out_conversations_come_back_exactly(spark, parser_with_outlier)
