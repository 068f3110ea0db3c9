"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

import hashlib
import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row doc variant key words size start spans position fingerprint n_hit score secrets place found".split()


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_conflicting_columns(frame: DataFrame) -> DataFrame:
    return frame.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_overlapping_texts(
    seed: int, count: int = 60
) -> list[tuple[int, str | None]]:
    """Generate overlapping texts from a small vocabulary, plus edge cases. A third share a boilerplate passage."""
    rng = random.Random(seed)
    vocabulary = ["a", "b", "ab", "é", "漢字", "Z\0", "long" * 6 + "1" + "word" * 4]
    vocabulary.append(vocabulary[-1].replace("1", "2"))

    def generate_text(word_limit: int) -> str:
        return "".join(
            rng.choice(vocabulary) + rng.choice("   \n\t")
            for _ in range(rng.randrange(word_limit))
        )

    boilerplate = "all rights are reserved by nobody in particular for now and ever "
    texts = [generate_text(80)]
    for i in range(count):
        source_text = rng.choice(texts)
        start = rng.randrange(len(source_text) + 1)
        texts.append(
            generate_text(25)
            + source_text[start : start + 250]
            + boilerplate * (i % 3 == 0)
            + generate_text(25)
        )
    texts += [None, "", " \n ", "x", texts[5], texts[5], "ha " * 300, "o" * 500]
    return list(zip(rng.sample(range(-20, 1000), len(texts)), texts))


def maximal_spans(positions: set[int]) -> list[dict]:
    starts, ends = (
        sorted(pos for pos in positions if pos + offset not in positions)
        for offset in (-1, 1)
    )
    return [{"start": start, "end": end + 1} for start, end in zip(starts, ends)]


def reference_deduplicate_bytes(rows: list[tuple], window: int) -> list[tuple]:
    """Remove all repeated byte n-grams. Return each text's ID, original size, removed spans and remaining bytes."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    ngram_counts = Counter(
        text[pos : pos + window]
        for _, text in texts
        for pos in range(len(text) - window + 1)
    )
    results = []
    for doc_id, text in texts:
        removed_positions = set()
        for pos in range(len(text) - window + 1):
            if ngram_counts[text[pos : pos + window]] > 1:
                removed_positions.update(range(pos, pos + window))
        deduplicated = bytes(
            byte for pos, byte in enumerate(text) if pos not in removed_positions
        )
        results.append(
            (doc_id, len(text), maximal_spans(removed_positions), deduplicated)
        )
    return sorted(results)


def reference_deduplicate_words(rows: list[tuple], window: int) -> list[tuple]:
    """Remove previously seen word n-grams. Return each text's ID, word count, removed spans and remaining words."""
    seen_ngrams, results = set(), []
    for doc_id, text in sorted(rows):
        tokens, removed_positions = words(text), set()
        for pos in range(len(tokens) - window + 1):
            if (ngram := tuple(tokens[pos : pos + window])) in seen_ngrams:
                removed_positions.update(range(pos, pos + window))
            seen_ngrams.add(ngram)
        deduplicated = " ".join(
            token for pos, token in enumerate(tokens) if pos not in removed_positions
        )
        results.append(
            (doc_id, len(tokens), maximal_spans(removed_positions), deduplicated)
        )
    return results


def simhash(text: str | None) -> int:
    tokens = words(ascii_lower(text))
    shingles = [
        " ".join(tokens[pos : pos + 3])
        for pos in range(max(len(tokens) - 2, min(len(tokens), 1)))
    ]
    hash_counts = Counter(
        xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles
    )
    bit_counts = [
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def find_near_duplicate_groups(
    fingerprints: dict[int, int], max_distance: int = 2
) -> dict[int, int]:
    pairs = (
        (left, right) for left in fingerprints for right in fingerprints if left < right
    )
    edges = [
        (left, right)
        for left, right in pairs
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= max_distance
    ]
    return components(fingerprints, edges)


def reference_contamination(
    rows: list[tuple], benchmark_items: list[tuple], window: int = 13
) -> list[tuple]:
    """Return each text's ID, word count, matched word count, matched benchmark item IDs and contamination flag."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram = {}
    for item_id, text in benchmark_items:
        if tokens := tokenize(text):
            for pos in range(max(len(tokens) - window + 1, 1)):
                item_ids_by_ngram.setdefault(tokens[pos : pos + window], set()).update(
                    [] if item_id is None else [str(item_id)]
                )
    results = []
    ngram_lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in rows:
        tokens = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for pos in range(len(tokens) - length + 1):
                if tokens[pos : pos + length] in item_ids_by_ngram:
                    hit_positions.update(range(pos, pos + length))
                    matched_ids |= item_ids_by_ngram[tokens[pos : pos + length]]
        results.append(
            (
                doc_id,
                len(tokens),
                len(hit_positions),
                sorted(matched_ids),
                bool(hit_positions) and 20 * len(hit_positions) >= len(tokens),
            )
        )
    return sorted(results, key=lambda row: (row[0] is None, row))
