"""Detect credentials in text using regex patterns and Shannon entropy."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.llm.arrays import lengths_to_offsets


@dataclass(frozen=True)
class SecretPattern:
    """A rule that flags each match of ``pattern`` whose capture ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0


@dataclass(frozen=True)
class EntropyRule:
    """A rule that flags a run of ASCII ``characters`` if any ``window`` reaches ``bits`` of entropy per character."""

    kind: str
    characters: str
    window: int
    bits: float


ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = (
    SecretPattern("assign", ASSIGNMENT_PATTERN, group=2, shortest=12),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
)

# Each threshold is slightly below the typical entropy of a random window over its character class.
ENTROPY_RULES = (
    EntropyRule("entropy_hex", "0-9A-Fa-f", 20, 3.0),
    EntropyRule("entropy_base32", "A-Z2-7", 20, 3.6),
    EntropyRule("entropy_base64", "A-Za-z0-9+/_-", 20, 3.9),
)

# Known false positives of the entropy rules.
ALLOW_LIST = (
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",  # UUIDs
    r"[0-9+/_-]+",  # numbers and dates
    r"([A-Z]?[a-z]{2,}(?![a-z])|[0-9]{1,8}(?![0-9A-Za-z])|[/_-])+",  # words, and identifiers and paths made of words
    r"sha(256|384|512)-.*",  # Subresource Integrity hashes
    r".*(?i:example|placeholder|changeme|abcdefghij|0123456789).*",  # placeholders and sequential characters
)

BLOCK_WINDOWS = 1 << 16
# Entropy is summed in fixed point at this resolution, in bits, so rounding errors do not accumulate along a string.
ENTROPY_RESOLUTION = 2.0**-30
FINDINGS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


def window_entropies(codes: np.ndarray, window: int) -> np.ndarray:
    """Compute the Shannon entropy, in bits per character, of each sliding window of ``window`` character codes.

    Each step changes only the counts of the characters entering and leaving the window, so the sum of ``c * log2(c)``
    over all counts is updated incrementally.
    """
    order = np.argsort(codes, kind="stable")
    sorted_keys = codes[order].astype(np.int64) * (len(codes) + window) + order
    ranks = np.arange(len(codes))
    # Count the other occurrences of each character in the window when it enters and when it leaves.
    entry_counts = np.empty_like(order)
    exit_counts = np.empty_like(order)
    entry_counts[order] = ranks - np.searchsorted(
        sorted_keys, sorted_keys - window, "right"
    )
    exit_counts[order] = np.searchsorted(sorted_keys, sorted_keys + window) - ranks - 1

    counts = np.arange(window + 1)
    increments = np.diff(
        np.rint(counts * np.log2(np.maximum(counts, 1)) / ENTROPY_RESOLUTION).astype(
            np.int64
        )
    )
    deltas = increments[entry_counts]
    deltas[window:] -= increments[exit_counts[:-window]]
    return (
        np.log2(window) - np.cumsum(deltas)[window - 1 :] * ENTROPY_RESOLUTION / window
    )


def _has_high_entropy(strings: list[str], of: EntropyRule) -> np.ndarray:
    """Return a mask of the strings that have a window at or above the rule's entropy threshold."""
    offsets = lengths_to_offsets([len(string) for string in strings])
    codes = np.frombuffer("".join(strings).encode("ascii"), np.uint8)
    mask = np.zeros(len(strings), bool)
    for block_start in range(0, len(codes), BLOCK_WINDOWS):
        entropies = window_entropies(
            codes[block_start : block_start + BLOCK_WINDOWS + of.window - 1], of.window
        )
        starts = block_start + np.flatnonzero(entropies >= of.bits)
        string_indices = np.searchsorted(offsets, starts, "right") - 1
        mask[string_indices[starts + of.window <= offsets[string_indices + 1]]] = True
    return mask


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield each match with its row index. Rows are prefiltered with Arrow's faster regex engine."""
    compiled = re.compile(pattern, re.ASCII)
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, pattern).fill_null(False)
    ):
        for match in compiled.finditer(texts[row].as_py()):
            yield row, match


def _iter_findings(
    texts: pa.Array,
    patterns: Sequence[SecretPattern],
    entropy_rules: Sequence[EntropyRule],
    allow_list: Sequence[str],
) -> Iterator[list[tuple[str, int, int]]]:
    pattern_findings = [[] for _ in range(len(texts))]
    entropy_findings = [[] for _ in range(len(texts))]
    for secret_pattern in patterns:
        for row, match in _iter_matches(texts, secret_pattern.pattern):
            if len(match[secret_pattern.group]) >= secret_pattern.shortest:
                pattern_findings[row].append((secret_pattern.kind, *match.span()))

    allow_matchers = [re.compile(pattern).fullmatch for pattern in allow_list]
    for rule in entropy_rules:
        candidates = list(
            _iter_matches(texts, f"[{rule.characters}]{{{rule.window},}}")
        )
        for index in np.flatnonzero(
            _has_high_entropy([match[0] for _, match in candidates], rule)
        ):
            row, match = candidates[index]
            if not any(is_allowed(match[0]) for is_allowed in allow_matchers):
                entropy_findings[row].append((rule.kind, *match.span()))

    for findings, entropy_spans in zip(pattern_findings, entropy_findings):
        pattern_spans, max_end = set(findings), 0
        for finding in sorted(
            findings + entropy_spans, key=lambda span: (span[1], -span[2])
        ):
            if finding[2] > max_end and finding not in pattern_spans:
                findings.append(finding)
            max_end = max(max_end, finding[2])
        yield sorted(findings, key=lambda span: span[1])


def find_secrets(
    documents: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    entropy_rules: Sequence[EntropyRule] = ENTROPY_RULES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Scan the full ``text`` and add a ``secrets`` column with each finding's ``kind``, ``start`` and ``end``.

    Every match of ``patterns`` is reported. A run flagged by ``entropy_rules`` is reported unless it fully matches an
    ``allow_list`` pattern or is contained in another finding. Offsets are in code points and ``end`` is exclusive.
    Findings are sorted by ``start``, with ties broken by the order in which their kinds are given.

    Null or empty text has no findings. Each row is scanned independently, regardless of its other columns, and an
    existing ``secrets`` column is replaced. Empty input returns no rows.
    """

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            _iter_findings(texts, patterns, entropy_rules, allow_list), FINDINGS_TYPE
        )

    return documents.withColumn("secrets", scan("text"))
