"""Test secret spans against Python regexes, and check that the ledger avoids redundant scans."""

import random
import re

from spanwise.llm.secret_ledger import SCANNED, scan_versions
from spanwise.llm.secret_rules import BASE_RULES, SecretRule
from spanwise.settings import MAX_BROADCAST_BYTES
from spanwise.sources.store import Store
from spanwise.sources.tables import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, corpus
from tests.support import assert_rows, configured

FORMAT_SPANS_SQL = (
    "array_join(transform(spans, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
)

# All credentials in this file are fake test values.
FRAGMENTS = [
    *(
        "password",
        "Token",
        "API_KEY",
        "apikey",
        "ſecret",
        ": ",
        "=",
        " = '",
        '"',
        " ",
        "\n",
    ),
    *("🙂", "é", "abc", "abcdef", "AKIA", "ABCDEFGH", "0123456789ab"),
]


def brute_force_secret_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_pattern, re.I | re.A), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )
    return ",".join(span for *_, span in spans)


def test_spans_match_brute_force(spark, output):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=300))) for n in range(100)
    ] + EDGE_CASE_ROWS
    rows += [(100, "token: token: abcdefg"), (101, f"secret={'ab' * 12} " * 3000)]
    with configured(spark, {MAX_BROADCAST_BYTES.name: 0}):
        result_df = scan_versions(
            corpus(spark, rows + rows[:5]), output, rules=BASE_RULES
        )
        expected = [
            (doc_id, brute_force_secret_spans(text)) for doc_id, text in rows + rows[:5]
        ]
        assert_rows(result_df.selectExpr("doc_id", FORMAT_SPANS_SQL), expected)


def test_assignment_span_includes_key_but_min_length_applies_to_value(spark, output):
    rows = [
        (1, "🙂 Password = 'abcdef'"),
        (2, "password = 'abcde'"),
        (3, f"token={'ab' * 12} api_key:AKIA{'X' * 16}"),
    ]
    assert_rows(
        scan_versions(corpus(spark, rows), output).selectExpr(
            "doc_id", FORMAT_SPANS_SQL
        ),
        [
            (1, "assign:2:20"),
            (2, ""),
            (3, "assign:0:30,hex:6:30,assign:31:59,access:39:59"),
        ],
    )


def test_detects_private_keys_url_passwords_and_bearer_tokens(spark, output):
    rows = [
        (1, "-----BEGIN RSA PRIVATE KEY-----"),
        (2, "see postgres://me:madeup@db.example"),
        (3, "Bearer eyJaaaaaaaa.eyJbbbbbbbb.cccccccc"),
        (4, "the bearer of https://example.org:8080/ has no token"),
    ]
    assert_rows(
        scan_versions(corpus(spark, rows), output).selectExpr(
            "doc_id", FORMAT_SPANS_SQL
        ),
        [
            (1, "private_key:0:31"),
            (2, "url_password:18:24"),
            (3, "jwt:7:39,bearer:7:39"),
            (4, ""),
        ],
    )


def test_scans_only_new_blob_rule_pairs(spark, output):
    def scan(rows, *rules):
        versions_df = create_local_dataframe(
            spark, rows, "commit int, file string, text string"
        )
        result_df = scan_versions(versions_df, output, ["commit", "file"], rules)
        num_scanned_pairs = (
            Store(spark, output).read(SCANNED).selectExpr("explode(rules)").count()
        )
        return (
            result_df.selectExpr("commit", "file", FORMAT_SPANS_SQL),
            num_scanned_pairs,
        )

    pin_rule = SecretRule("pin", r"\d{4}")
    code_rule = SecretRule("code", "[A-Z]{3}")
    history = [(1, "a", "1234 ABC"), (2, "a", "gone"), (2, "copy", "1234 ABC")]
    assert scan(history, pin_rule)[1] == 2
    assert scan(history, pin_rule)[1] == 2
    assert Store(spark, output).version == 1

    result_df, num_scanned_pairs = scan(
        [(3, "moved", "1234 ABC"), (3, None, "5678")], pin_rule, code_rule
    )
    assert num_scanned_pairs == 2 + 1 + 2
    assert_rows(result_df, [(3, "moved", "pin:0:4,code:5:8"), (3, None, "pin:0:4")])

    result_df, num_scanned_pairs = scan(
        history[:1], SecretRule("pin", r"\d{3}"), code_rule
    )
    assert num_scanned_pairs == 5 + 1
    assert_rows(result_df, [(1, "a", "pin:0:3,code:5:8")])


def test_handles_empty_table(spark, output):
    assert_rows(scan_versions(corpus(spark, []), output), [])
