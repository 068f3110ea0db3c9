import base64
import gzip
import hashlib
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from playshelf.llm import reports
from playshelf.llm.capture_index import (
    SORTED_RUN_SCHEMA,
    loser_tree_merge,
    merge_runs,
    read_index,
    url_key,
)
from playshelf.llm.warc import read_archives, write_archives
from tests.llm.support import stored, table, with_conflicting_columns
from tests.support import at, rows

PAGES_SCHEMA = "page_id bigint, url string, html string, fetched timestamp"


def read_index_files(index_folder) -> list[list[str]]:
    return [
        file.read_text().splitlines()
        for file in sorted(Path(index_folder.path).glob("part-*"))
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 5, 16, 37])
def test_loser_tree_merges_any_number_of_runs(count):
    rng = random.Random(count)
    runs = [
        sorted(rng.choices(["", *"abcdefgh"], k=rng.randrange(9))) for _ in range(count)
    ]
    assert list(loser_tree_merge(runs)) == sorted(sum(runs, []))


def test_url_key_canonicalizes_urls():
    assert (
        url_key("https://www.Example.com:443/a/?y=2&x=1#top")
        == "com,example)/a?x=1&y=2"
    )
    assert url_key("http://me@m.example.com:8080") == "com,example,m:8080)/"
    assert url_key("no url\né") == "no%20url%0a%c3%a9"


def test_merge_runs_balances_files_despite_url_skew(spark, folder):
    rng = random.Random(1)
    lines = [
        f"{'hot' if i % 3 == 0 else rng.random()} {rng.random()}" for i in range(3000)
    ]
    runs = [sorted(lines[start::13]) for start in range(13)]
    merge_runs(
        table(spark, zip([*runs, runs[0], [], None]), SORTED_RUN_SCHEMA),
        folder,
        range_lines=200,
    )
    assert sum(read_index_files(folder), []) == sorted(lines + runs[0])
    assert max(map(len, read_index_files(folder))) < 300


def test_edge_case_pages_round_trip_as_response_and_revisit_records(spark, folder):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    long_html = "<p>" * 2_000_000
    fetched_at = at("2025-03-09 02:30")
    pages = [
        (3, "http://example.com/\r\nWARC-Type: revisit", warc_like_html, fetched_at),
        (3, "http://example.com/\r\nWARC-Type: revisit", warc_like_html, fetched_at),
        (4, None, warc_like_html, None),
        (5, "", None, fetched_at),
        (6, "http://example.com/", "", fetched_at),
        (7, "http://example.com/long", long_html, fetched_at),
        (None, "http://example.com/anonymous", warc_like_html, fetched_at),
    ]
    pages_df = with_conflicting_columns(table(spark, pages, PAGES_SCHEMA)).coalesce(2)
    write_archives(pages_df, folder, F.col("fetched"), archive_records=2)
    result = read_archives(folder)
    payload_bytes = len(warc_like_html.encode())
    assert rows(
        result.select("page_id", "record_type", "refers_to", "payload_bytes", "payload")
    ) == [
        (3, "response", None, payload_bytes, warc_like_html.encode()),
        (3, "response", None, payload_bytes, warc_like_html.encode()),
        (4, "revisit", 3, payload_bytes, None),
        (5, "response", None, 0, b""),
        (6, "revisit", 5, 0, None),
        (7, "response", None, len(long_html), long_html.encode()),
        (None, "revisit", 3, payload_bytes, None),
    ]
    dates = rows(result.filter("page_id in (4, 5)").select("url", "date"))
    assert dates == [
        ("about:blank", "1970-01-01T00:00:00Z"),
        ("about:blank", "2025-03-09T02:30:00Z"),
    ]
    for file in Path(folder.path, "archives").iterdir():
        assert gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: re"
        )


def test_url_history_is_chronological_and_small_payloads_are_not_deduplicated(
    spark, folder
):
    pages = [
        (i, f"https://www.example.com/{i % 2}", "tiny", at(f"2025-06-{30 - i}"))
        for i in range(10)
    ]
    write_archives(
        table(spark, pages, PAGES_SCHEMA), folder, F.col("fetched"), min_revisit_bytes=5
    )
    sort_keys = [
        line.split(" ")[:2] for line in sum(read_index_files(folder / "index"), [])
    ]
    assert sort_keys[:5] == [
        ["com,example)/0", f"202506{day}000000"] for day in (22, 24, 26, 28, 30)
    ]
    history = read_archives(
        folder, read_index(folder / "index").filter("url_key = 'com,example)/1'")
    )
    assert rows(history.select("page_id", "record_type")) == [
        (page_id, "response") for page_id in (1, 3, 5, 7, 9)
    ]


def test_empty_input_writes_no_records(spark, folder):
    write_archives(table(spark, [], PAGES_SCHEMA), folder, at("2025-01-01"))
    assert rows(read_archives(folder)) == []


def test_archived_pages_report_matches_reference(spark, corpus):
    first_ids, expected = {}, []
    for page_id, html in sorted(stored(corpus, "pages", "page_id", "html")):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest())
        first_id = first_ids.setdefault(html, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(html.encode()), digest.decode(), *type_and_ref))
    assert rows(reports.archived_pages(spark, corpus)) == expected
