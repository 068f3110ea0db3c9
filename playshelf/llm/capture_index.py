"""Build a sorted index of web captures using an external merge.

Each entry is a CDXJ line: a URL key, a timestamp and a JSON object. Sorting the lines groups each page's captures in
chronological order. Each archive provides one sorted run. The runs are range-partitioned on sampled boundaries, and
each task merges the segments of one range with a loser tree, so the runs never need to be re-sorted.
"""

import bisect
import itertools
import json
import math
import re
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.llm.arrays import Batches
from playshelf.operators.totals import with_row_number
from playshelf.session import get_task_count
from playshelf.sources.folders import Folder

SORTED_RUN_SCHEMA = "lines array<string>"
CAPTURE_DETAILS_SCHEMA = "page_id bigint, record_type string, digest string, filename string, offset bigint, length bigint"
LINES_PER_RANGE = 250_000
SAMPLES_PER_RANGE = 64
LINES_PER_BATCH = 10_000

URL_PATTERN = re.compile(
    r"[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)\.?(:\d+)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)
DEFAULT_PORTS = (":80", ":443")
PRINTABLE_ASCII = "".join(map(chr, range(0x21, 0x7F)))


def escape_url(url: str) -> str:
    """Percent-encode spaces, control and non-ASCII characters so that a URL cannot corrupt a header or index line."""
    return quote(url, safe=PRINTABLE_ASCII)


def url_key(url: str) -> str:
    """Canonicalize a URL into a SURT-style key that sorts pages from the same domain together.

    ``https://www.Example.com/a/?y=2&x=1#top`` becomes ``com,example)/a?x=1&y=2``. Input that is not a URL is only
    escaped and lowercased.
    """
    url = escape_url(url).lower()
    if not (match := URL_PATTERN.fullmatch(url)):
        return url
    host, port, path, query = match.groups("")
    host_key = ",".join(reversed(host.split("."))) + (
        "" if port in DEFAULT_PORTS else port
    )
    return f"{host_key}){path.rstrip('/') or '/'}" + (
        "?" + "&".join(sorted(query.split("&"))) if query else ""
    )


def format_index_line(url: str, date: str, **details: object) -> str:
    """Format the CDXJ line for a capture at an ISO ``date``. ``details`` holds the ``CAPTURE_DETAILS_SCHEMA`` fields."""
    return " ".join(
        [
            url_key(url),
            re.sub(r"\D", "", date),
            json.dumps(details, separators=(",", ":")),
        ]
    )


def loser_tree_merge(runs: Sequence[Iterable[str]]) -> Iterator[str]:
    """Merge sorted runs with a loser tree, using one comparison per tree level (Knuth, TAOCP, section 5.4.1).

    Each internal node stores the losing run, so advancing the winner only updates its path to the root.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def sorts_before(i: int, j: int) -> bool:
        return heads[i] is not None and (heads[j] is None or heads[i] < heads[j])

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )

    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner], node = next(iterators[winner], None), winner + num_runs
        while node := node // 2:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner


def _sample_range_boundaries(runs: DataFrame, range_lines: int) -> list[str]:
    """Sample range partition boundaries. These are full lines, so the captures of one URL can span partitions."""
    num_lines = runs.agg(F.sum(F.size("lines"))).first()[0] or 1
    num_ranges = max(
        get_task_count(runs.sparkSession), math.ceil(num_lines / range_lines)
    )
    stride = math.ceil(num_lines / num_ranges / SAMPLES_PER_RANGE)
    sample = runs.select(F.explode("lines").alias("line")).filter(
        F.xxhash64("line") % stride == 0
    )
    boundaries = with_row_number(sample, ["line"], "place").filter(
        F.col("place") % math.ceil(num_lines / num_ranges / stride) == 0
    )
    return sorted(row.line for row in boundaries.collect())


def merge_runs(
    runs: DataFrame, index_dir: Folder, range_lines: int = LINES_PER_RANGE
) -> None:
    """Merge sorted runs (``SORTED_RUN_SCHEMA``) into a new directory of text files, globally sorted in filename order.

    Null and empty runs are skipped, and duplicate lines are kept. Each task holds up to roughly ``range_lines`` lines.
    """
    runs = runs.select("lines").filter(F.size("lines") > 0)
    boundaries = runs.sparkSession.sparkContext.broadcast(
        _sample_range_boundaries(runs, range_lines)
    )
    segment_schema = pa.schema(
        [("range", pa.int32()), ("lines", pa.list_(pa.string()))]
    )

    def split_by_range(batches: Batches) -> Batches:
        for run in itertools.chain.from_iterable(batch["lines"] for batch in batches):
            segments = itertools.groupby(
                run.as_py(), lambda line: bisect.bisect_left(boundaries.value, line)
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {"range": range_id, "lines": list(lines)}
                    for range_id, lines in segments
                ],
                segment_schema,
            )

    def merge_partition(batches: Batches) -> Batches:
        lines = loser_tree_merge(
            [map(str, run.values) for batch in batches for run in batch["lines"]]
        )
        while chunk := list(itertools.islice(lines, LINES_PER_BATCH)):
            yield pa.record_batch({"line": chunk})

    segments = runs.mapInArrow(
        split_by_range, f"range int, {SORTED_RUN_SCHEMA}"
    ).repartitionById(len(boundaries.value) + 1, "range")
    segments.mapInArrow(merge_partition, "line string").write.text(index_dir.path)


def read_index(index_dir: Folder) -> DataFrame:
    """Read an index into ``url_key``, ``timestamp`` and the ``CAPTURE_DETAILS_SCHEMA`` columns."""
    fields = F.split("value", " ", 3)
    entries = index_dir.spark.read.text(index_dir.path).select(
        fields[0].alias("url_key"),
        fields[1].alias("timestamp"),
        F.from_json(fields[2], CAPTURE_DETAILS_SCHEMA).alias("details"),
    )
    return entries.select("url_key", "timestamp", "details.*")
