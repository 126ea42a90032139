"""Test that fill-in-the-middle examples match plain string slicing and round-trip to the original text."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetjolt.llm.code_points import ExceptionIndex
from fleetjolt.llm.infilling import Infilling
from tests.comparing import assert_same_rows
from tests.llm.builders import make_documents, get_physical_plan


def brute_force(doc_id: int | None, text: str | None, infilling: Infilling) -> tuple:
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if infilling.unit == "line" else text
    digest = hashlib.sha256(
        f"{infilling.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in infilling.sentinels)
        or draws[2] % 100 >= infilling.rearranged_percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    parts = ["".join(part) for part in (units[:low], units[low:high], units[high:])]
    prefix, middle, suffix = (
        sentinel + part
        for sentinel, part in zip(infilling.sentinels, parts, strict=True)
    )
    form, context = (
        ("spm", suffix + prefix)
        if draws[3] % 100 < infilling.spm_percent
        else ("psm", prefix + suffix)
    )
    return (
        doc_id,
        len(units),
        form,
        len(parts[0]),
        len(parts[1]),
        context + middle,
        text,
    )


@given(st.text())
def test_index_converts_between_char_and_byte_offsets(text):
    index = ExceptionIndex.of(np.frombuffer(text.encode(), np.uint8))
    offsets = [len(text[:end].encode()) for end in range(len(text) + 1)]
    assert index.to_bytes(np.arange(len(text) + 1)).tolist() == offsets
    assert index.to_chars(np.array(offsets)).tolist() == list(range(len(text) + 1))
    assert len(index.byte_starts) == sum(not char.isascii() for char in text)


@pytest.mark.parametrize(
    "infilling",
    [Infilling(seed=7), Infilling("char", 1, 80, 30, ("«pre»", "«mid»", "«suf»"))],
)
def test_examples_match_brute_force_and_round_trip(spark, infilling):
    rng = random.Random(1)
    alphabet = [
        "a",
        "b ",
        "\n",
        "\r\n",
        "é",
        "字",
        "🚗",
        "́",
        " ",
        "\0",
        "<",
        "P",
        ">",
        "«",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(300)]
    texts += [
        None,
        "",
        "\n",
        "\n\n",
        "one line",
        "has <M> inside\n",
        "has «suf» inside",
        "é🚗 long\n" * 600_000,
        "end",
    ]
    rows = [
        *enumerate(texts),
        (None, "no\nid\n"),
        (-5, "twice\nover"),
        (-5, "twice\nover"),
    ]
    examples_df = infilling.transform(make_documents(spark, rows))
    assert "Exchange" not in get_physical_plan(examples_df)
    actual = examples_df.withColumn("restored", infilling.restored()).collect()
    assert_same_rows(actual, [brute_force(*row, infilling) for row in rows])
    assert {row.form for row in actual} == {"plain", "psm", "spm"}


def test_handles_empty_input_null_text_and_invalid_utf8(spark):
    infilling = Infilling("char")
    assert infilling.transform(make_documents(spark, [])).collect() == []
    assert infilling.transform(make_documents(spark, [None])).collect() == [
        (0, 0, "plain", None, None, "")
    ]
    # Synthetic invalid UTF-8: a lead byte without its continuation byte.
    malformed_df = infilling.transform(
        spark.sql("SELECT 1 AS doc_id, string(X'61C362') AS text")
    )
    assert malformed_df.select("n", infilling.restored()).collect() == [(3, "a�b")]


@pytest.mark.parametrize(
    "sentinels", [("a", "a", "b"), ("ab", "bc", "d"), ("|p|", "m", "s"), ("", "m", "s")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="overlap"):
        Infilling(sentinels=sentinels)
