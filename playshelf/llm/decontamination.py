"""Detect benchmark contamination in documents with a prefix-filtered set join, using only native Spark expressions.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency. A passage containing
``t`` of a set's ``n`` members must contain one of its first ``n - t + 1`` (Chaudhuri et al., "A Primitive Operator for
Similarity Joins in Data Cleaning"). Containment requires all members, so the prefix is the window's rarest shingle.

The corpus is scanned twice: once for shingle frequencies and once for the join. The benchmark's shingles are counted
first. If they are few enough to broadcast, no text is shuffled; otherwise the corpus's shingles use a shuffle join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playshelf.llm.documents import (
    ROW_KEY_COLUMNS,
    doc_id_from_row_key,
    identity,
    lower_words,
    packed,
)
from playshelf.operators.joins import (
    MAX_BROADCAST_ROWS,
    join_bounded_lookup,
    join_lookup,
)
from playshelf.operators.ranking import first_per_key
from playshelf.sources.scratch import materialize, materialize_and_measure

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)


def _words() -> Column:
    return lower_words("text", SEPARATORS).alias("words")


def _shingle_at(position: Column, width: Column) -> Column:
    return F.xxhash64(F.slice("words", position + 1, width))


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct sliding windows of each ``item``, each as a ``passage`` of ``length`` words."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), _words())
    items = items.withColumn(
        "length", F.least(F.size("words"), F.lit(window_words))
    ).filter("length > 0")
    starts = items.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1))
    )
    passage = F.array_join(F.slice("words", "start", "length"), " ")
    return starts.select("item", "length", passage.alias("passage")).distinct()


def _window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Return every ``shingle`` of each distinct window, with its ``offset`` within the window."""
    passages = (
        windows.select("passage", "length")
        .distinct()
        .withColumn("words", F.split("passage", " "))
    )
    width = F.least("length", F.lit(shingle_words))
    offsets = passages.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("length") - width))
    )
    return offsets.select(
        "passage",
        "length",
        "offset",
        _shingle_at(F.col("offset"), width).alias("shingle"),
    )


def _document_shingles(split: DataFrame, widths: list[int]) -> DataFrame:
    """Explode ``words`` into one ``shingle`` per width and ``position``, with one ``is_end`` sentinel per document."""
    positions = split.withColumn(
        "position", F.explode_outer(F.sequence(F.lit(0), "n_words"))
    )
    position = F.col("position")
    remaining = F.col("n_words") - F.col("position")
    shingles = F.array(
        *[
            F.when(remaining >= width, _shingle_at(position, F.lit(width)))
            for width in widths
        ]
    )
    exploded = positions.select("*", F.posexplode(shingles).alias("turn", "shingle"))
    return exploded.withColumn("is_end", (remaining == 0) & (F.col("turn") == 0))


def _rarest_shingles(window_shingles: DataFrame, doc_shingles: DataFrame) -> DataFrame:
    """Return the least frequent ``shingle`` of each window, with its ``offset`` and the window's ``length``."""
    keys, metrics = materialize_and_measure(
        window_shingles.select("shingle").distinct(), count=F.count("*")
    )
    if metrics["count"] <= MAX_BROADCAST_ROWS:
        doc_shingles = doc_shingles.join(F.broadcast(keys), "shingle", "left_semi")
    frequencies = join_lookup(
        window_shingles, doc_shingles.groupBy("shingle").count(), "shingle"
    )
    rarest = first_per_key(
        frequencies, ["passage"], [F.asc_nulls_first("count"), "shingle", "offset"]
    )
    # A shingle missing from the corpus has a null count and sorts first. Its window cannot match, so drop it.
    return (
        rarest.dropna(subset="count").select("shingle", "offset", "length").distinct()
    )


def _find_candidate_passages(
    split: DataFrame, doc_shingles: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Return each ``passage`` with a window's prefix at the expected offset, plus a null-passage row per document."""
    prefixes, metrics = materialize_and_measure(prefixes, count=F.count("*"))
    # Align the window with the document on the matching shingle. The whole window must fit within the document.
    start = F.col("position") - F.col("offset")
    in_bounds = (start >= 0) & (start + F.col("length") <= F.col("n_words"))
    span = F.when(in_bounds, F.struct(start.alias("start"), "length"))
    if metrics["count"] <= MAX_BROADCAST_ROWS:
        hits = doc_shingles.join(F.broadcast(prefixes), "shingle", "left")
        candidates = hits.filter(in_bounds | F.col("is_end")).withColumn("place", span)
    else:
        # Drop the word arrays before shuffling the shingles, then join the candidate spans back to the documents.
        hits = join_lookup(doc_shingles.drop("words"), prefixes, "shingle", "inner")
        joined = join_lookup(
            split,
            hits.groupBy(*ROW_KEY_COLUMNS).agg(F.collect_set(span).alias("places")),
            ROW_KEY_COLUMNS,
        )
        candidates = joined.withColumn(
            "place", F.explode(F.array_append(F.coalesce("places", F.array()), None))
        )
    passage = F.array_join(
        F.slice("words", F.col("place.start") + 1, "place.length"), " "
    )
    return candidates.select(
        *ROW_KEY_COLUMNS, "n_words", "place.*", passage.alias("passage")
    )


def _verify_candidates(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """Return ``n_hit`` and ``items`` for each document with a candidate that exactly matches a window."""
    # Aggregate positions and items separately to avoid a fan-out of every window occurrence by every matching item.
    positions = F.flatten(
        F.collect_set(F.sequence("start", F.col("start") + F.col("length") - 1))
    )
    verified = join_lookup(
        candidates, windows.select("passage").distinct(), "passage", "left_semi"
    )
    counts = verified.groupBy(*ROW_KEY_COLUMNS).agg(
        F.size(F.array_distinct(positions)).cast("bigint").alias("n_hit")
    )
    matches = (
        candidates.select(*ROW_KEY_COLUMNS, "passage")
        .distinct()
        .join(windows, "passage")
    )
    return counts.join(
        matches.groupBy(*ROW_KEY_COLUMNS).agg(
            F.sort_array(F.collect_set("item")).alias("items")
        ),
        ROW_KEY_COLUMNS,
    )


def _compute_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    percent: float,
    shingle_words: int,
) -> DataFrame:
    widths = F.collect_set(F.least("length", F.lit(shingle_words)))
    windows, metrics = materialize_and_measure(
        _benchmark_windows(benchmark, window_words), widths=widths
    )
    tokenized = documents.select(*identity(), _words()).withColumn(
        "n_words", F.size("words")
    )
    doc_shingles = _document_shingles(tokenized, metrics["widths"] or [shingle_words])
    prefixes = _rarest_shingles(_window_shingles(windows, shingle_words), doc_shingles)
    candidates = materialize(
        _find_candidate_passages(tokenized, doc_shingles, prefixes)
    )

    word_counts = candidates.filter(F.col("passage").isNull()).select(
        *ROW_KEY_COLUMNS, F.col("n_words").cast("bigint")
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= percent * F.col("n_words")
    )
    overlaps = join_lookup(
        word_counts, _verify_candidates(candidates, windows), ROW_KEY_COLUMNS
    ).fillna({"n_hit": 0})
    return overlaps.withColumns(
        {"items": F.coalesce("items", F.array()), "contaminated": is_contaminated}
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    percent: float = 5,
    shingle_words: int = 5,
) -> DataFrame:
    """Measure the overlap of each document's full ``text`` with ``benchmark``, a table of ``item_id`` and ``text``.

    A window is ``window_words`` consecutive words of an item, or the whole item if shorter, with A-Z lowercased and
    ASCII punctuation removed. The result has each row's ``doc_id`` and ``n_words``; ``n_hit``, the number of words
    covered by matching windows; ``items``, the matching item ids as sorted strings; and ``contaminated``, true when
    ``n_hit`` is positive and at least ``percent`` percent of ``n_words``. ``shingle_words`` only affects performance.

    Text that is null or has no words gives a zero word count for a document and no windows for an item. An item with a
    null id counts toward ``n_hit`` but is omitted from ``items``. Duplicate items count once; duplicate documents and
    those with a null id each get their own row. Empty ``documents`` returns no rows, and an empty benchmark matches
    nothing. Other columns are ignored.
    """
    overlaps = _compute_overlaps(
        documents, benchmark, window_words, percent, shingle_words
    )
    return overlaps.select(
        doc_id_from_row_key(), "n_words", "n_hit", "items", "contaminated"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    percent: float = 5,
    shingle_words: int = 5,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated and return the rest unchanged."""
    overlaps = _compute_overlaps(
        documents, benchmark, window_words, percent, shingle_words
    )
    keys = (
        overlaps.filter("contaminated")
        .select(F.struct(*ROW_KEY_COLUMNS).alias("key"))
        .distinct()
    )
    contaminated_keys, metrics = materialize_and_measure(keys, count=F.count("*"))
    packed_df = packed(documents, F.struct(*identity()).alias("key"))
    return join_bounded_lookup(
        packed_df, contaminated_keys, "key", metrics["count"], "left_anti"
    ).select("row.*")
