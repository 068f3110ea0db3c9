"""Tests for secret scanning. All credentials in these tests are fake."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from playshelf.llm import reports, secret_scan
from playshelf.llm.secret_scan import find_secrets, window_entropies
from tests.llm.support import sha256, stored, table, with_conflicting_columns
from tests.support import rows

HIGH_ENTROPY_TOKEN = "q8Zr3KfX1mWb7TnC5yHd9LsV"
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def collect_secrets(spark, *texts: str | None, **options) -> list[list[tuple]]:
    result = find_secrets(
        with_conflicting_columns(table(spark, enumerate(texts))), **options
    )
    return [
        [(secret["kind"], text[secret["start"] : secret["end"]]) for secret in secrets]
        for _, text, secrets in rows(result.select("doc_id", "text", "secrets"))
    ]


@pytest.mark.parametrize("size", [3, 20, 500])
def test_incremental_entropy_matches_full_recomputation(size):
    codes = np.random.default_rng(size).integers(9, size=size).astype(np.uint8)
    counts = [Counter(codes[i : i + 20].tolist()).values() for i in range(size - 19)]
    expected = [
        -sum(count / 20 * math.log2(count / 20) for count in window)
        for window in counts
    ]
    assert window_entropies(codes, 20).tolist() == pytest.approx(expected)


def test_pattern_matches_use_code_point_offsets(spark):
    texts = [
        "😀 API_KEY = 'aaaabbbbcccc' AKIAAAAABBBBCCCCDD",
        "token=" + "ab" * 8,
        "ſecret=aaaabbbbcccc",
    ]
    assert collect_secrets(spark, *texts) == [
        [("assign", "API_KEY = 'aaaabbbbcccc"), ("access", "AKIAAAAABBBBCCCCDD")],
        [("assign", "token=" + "ab" * 8), ("hex", "ab" * 8)],
        [],
    ]


def test_match_below_min_length_still_consumes_input(spark):
    assert collect_secrets(
        spark, "token: secret: aaaabbbbcccc", "AKIAAAAABBBBCCCCD", "a" * 15
    ) == [[], [], []]


def test_entropy_scan_detects_secrets_without_known_pattern(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "BLOCK_WINDOWS", 16)
    padded = "x" * 300 + HIGH_ENTROPY_TOKEN + "x" * 300
    hex_token = "9F86D081884C7D659A2FEAA0C55AD015"
    actual = collect_secrets(
        spark,
        f"é {HIGH_ENTROPY_TOKEN}.",
        padded,
        hex_token,
        f"secret={HIGH_ENTROPY_TOKEN}",
        "xyz" * 20,
    )
    assert actual == [
        [("entropy_base64", HIGH_ENTROPY_TOKEN)],
        [("entropy_base64", padded)],
        [("entropy_hex", hex_token)],
        [("assign", f"secret={HIGH_ENTROPY_TOKEN}")],
        [],
    ]


def test_allow_list_suppresses_only_entropy_findings(spark):
    allowed = [
        "quickBrownFoxJumpsOverLazyDog",
        f"sha256-{HIGH_ENTROPY_TOKEN}",
        f"EXAMPLE{HIGH_ENTROPY_TOKEN}",
    ]
    assert all(collect_secrets(spark, *allowed, allow_list=[]))
    assert collect_secrets(spark, *allowed, "token=example-example") == [
        [],
        [],
        [],
        [("assign", "token=example-example")],
    ]


def test_handles_edge_case_rows(spark):
    long_text = "plain words " * 100_000 + HIGH_ENTROPY_TOKEN
    assert collect_secrets(spark, None, "", long_text, long_text) == [
        [],
        [],
        *[[("entropy_base64", HIGH_ENTROPY_TOKEN)]] * 2,
    ]
    assert collect_secrets(spark) == []


def test_secrets_report_matches_regex_reference(spark, sample_data):
    rules = [
        ("assign", f"(?ai){ASSIGNMENT_PATTERN}", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    texts = dict(stored(sample_data, "documents", "doc_id", "text"))
    actual = rows(reports.document_secrets(spark, sample_data))
    assert len(actual) == len(texts) and any(row[-1] for row in actual)
    for doc_id, *counts, digest, spans in actual:
        by_kind = [
            [
                (kind, *match.span())
                for match in re.finditer(pattern, texts[doc_id])
                if len(match[group]) >= min_length
            ]
            for kind, pattern, group, min_length in rules
        ]
        expected = [
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(sum(by_kind, []), key=lambda span: span[1])
        ]
        assert (counts, digest) == (list(map(len, by_kind)), sha256(",".join(expected)))
        assert set(expected) <= set(spans.split(","))
