"""Tests for secret scanning. All credentials are fake, generated for the tests from a random seed."""

import hashlib
import random
import re
import string

import pytest

from fleetjolt.llm import queries
from fleetjolt.llm.credentials import SecretScanner
from fleetjolt.llm.format_automaton import END, FormatAutomaton
from tests.comparing import assert_same_rows
from tests.llm.builders import make_documents, make_prose

REFERENCE_RULES = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]+)", 16),
}


def make_fake_credential(
    seed, prefix="demo_", alphabet=string.ascii_letters + string.digits, length=30
):
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length))


def find_reference_spans(text, group=1):
    matches = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(matches, key=lambda span: span[1])


def spans(spark, scanner, texts):
    rows = sorted(
        make_documents(spark, texts).select("doc_id", scanner.spans()).collect()
    )
    return [[span[:3] for span in row[1]] for row in rows]


@pytest.fixture(scope="module")
def scanner(spark):
    texts = [
        f"{make_prose(i, 40)} api_key = '{make_fake_credential(i)}' {make_prose(-i, 40).title()}"
        for i in range(300)
    ] + [None, ""]
    known_secrets = [
        ("serial", make_fake_credential(i, "SN-", "0123456789ABCDEF", 20))
        for i in range(100)
    ] + [(None, "x"), ("odd", None)]
    return SecretScanner.fit(
        make_documents(spark, texts),
        spark.createDataFrame(known_secrets, "kind string, value string"),
    )


def test_automaton_keeps_prefix_states_and_merges_body_into_loop():
    automaton = FormatAutomaton.infer(
        make_fake_credential(i, "KEY-", "0123456789abcdef") for i in range(400)
    )
    assert 5 <= len(automaton.costs) <= 12
    assert automaton.bits(
        make_fake_credential(-1, "KEY-", "0123456789abcdef")
    ) == pytest.approx(30 * 4, abs=10)
    assert (
        automaton.bits(make_fake_credential(-1, "YEK-", "0123456789abcdef"))
        > 30 * 4 + 25
    )
    for costs in automaton.costs:
        assert END in costs and sum(
            2**-bits for bits in costs.values()
        ) == pytest.approx(1)


def test_detects_held_out_credentials_without_context_and_ignores_long_words(
    spark, scanner
):
    secrets = [make_fake_credential(i) for i in range(1000, 1050)] + [
        make_fake_credential(i, "SN-", "0123456789ABCDEF", 20) for i in (500, 501)
    ]
    assert spans(spark, scanner, [f"😀 use {secret}." for secret in secrets]) == [
        [("format", 6, 6 + len(secret))] for secret in secrets
    ]
    clean_texts = [
        "menquaingcormenquaing",
        "Quamencoringmenstqua",
        "cor/menqua/ingmen/restul.html",
        "-" * 40,
        make_prose(7, 900),
    ]
    assert spans(spark, scanner, clean_texts) == [[]] * len(clean_texts)


def test_rules_match_reference_on_edge_cases(spark):
    texts = [
        None,
        "",
        f"é PassWord\"  :  '{'x' * 12}' secret={'x' * 11} toKen={'x' * 12} apikey=\t{'x' * 12}",
        f"AKIA{'Z' * 14} AKIA{'Z' * 13} {'a1' * 8} {'b' * 15} g{'0' * 17}g",
        f"token = {'ab' * 10} passwd:AKIA{'7' * 16} token=token=secret={'y' * 12}",
        f"{make_prose(1, 200_000)} secret: {'z' * 5000}",
    ]
    rules_only_scanner = SecretScanner.fit(make_documents(spark, []))
    assert spans(spark, rules_only_scanner, texts) == [
        find_reference_spans(text) for text in texts
    ]
    assert [len(find_reference_spans(text)) for text in texts] == [0, 0, 1, 3, 6, 1]
    assert spans(spark, rules_only_scanner, []) == []


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, scanner):
    rows = [(1, f"é token = \"{'ab' * 10}\" or {make_fake_credential(2000)}")] * 2 + [
        (2, None),
        (3, ""),
        (None, "clean\ntext"),
    ]
    assert_same_rows(
        make_documents(spark, rows).select("doc_id", scanner.redacted()).collect(),
        [(1, 'é token = "[SECRET]" or [SECRET]')] * 2 + rows[2:],
    )


def test_query_reports_all_rule_matches(spark, samples):
    folder = str(samples / "sf0.01")
    rows = (
        queries.secret_spans(spark, folder)
        .join(queries.table(spark, folder, "documents"), "doc_id")
        .collect()
    )
    assert len(rows) == 1000 and any(row.spans for row in rows)
    for row in rows:
        expected = [
            ":".join(map(str, span)) for span in find_reference_spans(row.text, group=0)
        ]
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            "".join(expected).count(kind) for kind in REFERENCE_RULES
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("format")
        ] == expected


def test_query_assignment_spans_start_at_key_name(spark, tmp_path):
    # In the second text, the hex match includes the first letter of the key name.
    texts = [
        f"😀 Token = '{'ab' * 8}'",
        f"{'0' * 15}apikey:AKIA{'Z' * 14}",
        f"secret={'x' * 11}",
        None,
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    expected = ["assign:2:27,hex:11:27", "hex:0:16,assign:15:40,access:22:40", "", ""]
    assert [row.base_sha256 for row in rows] == [
        hashlib.sha256(doc_spans.encode()).hexdigest() for doc_spans in expected
    ]
    assert rows[0].spans == expected[0]
