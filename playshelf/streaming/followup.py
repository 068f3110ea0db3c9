"""Check whether a store document was fetched in time for each game in an owned-games reply.

A stream-stream join would pair every owner of a popular game with every fetch of it. Instead, time is
bucketed into slots the length of the follow-up window, keeping only each game's first and last successful
fetch per slot. A request's window spans the end of one slot and the start of the next, so only the last
fetch in its own slot and the first fetch in the next need checking.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions import json_text
from playshelf.functions.times import HOUR_SECONDS
from playshelf.operators.joins import join_lookup
from playshelf.plans.loading.snapshots import owned_games_json
from playshelf.sources.batches import BatchFolder, KeyedTable
from playshelf.sources.dataset import BATCH_BYTES, StreamingDataset
from playshelf.sources.folders import Folder
from playshelf.sources.scratch import resolve_output_folder
from playshelf.streaming.feeds import process_staged_batches

FOLLOWUP_WINDOW_MICROS = 12 * HOUR_SECONDS * 1_000_000

FETCHES_SCHEMA = "appid string, slot bigint, first_at bigint, last_at bigint"
REQUESTS_SCHEMA = (
    "reply_id bigint, account_id bigint, appid string, at bigint, slot bigint"
)
RESULTS_SCHEMA = "reply_id bigint, account_id bigint, games bigint, served bigint"


def followup_table(folder: Folder) -> KeyedTable:
    """Return the table of total and served game counts per owned-games reply."""
    return KeyedTable(folder / "followup", RESULTS_SCHEMA, ["reply_id"])


def _extract_requests(library_replies: DataFrame) -> DataFrame:
    appids = F.transform(
        json_text.array_records(owned_games_json("body")),
        lambda record: record["appid"],
    )
    return library_replies.select(
        "reply_id",
        "account_id",
        F.explode(F.array_distinct(F.array_compact(appids))).alias("appid"),
        F.unix_micros("fetched_at").alias("at"),
    )


def _extract_successful_fetches(detail_replies: DataFrame) -> DataFrame:
    is_successful = json_text.is_true_at(
        json_text.get_field(json_text.parse("body"), "appid"), "success"
    )
    return detail_replies.filter(is_successful).select(
        "appid", F.unix_micros("fetched_at").alias("at")
    )


def _slot_start() -> Column:
    """Return the start time of the slot containing ``at``."""
    return (F.col("at") - F.pmod("at", F.lit(FOLLOWUP_WINDOW_MICROS))).alias("slot")


def mark_served(requests: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add a ``served`` column indicating whether each request's game was fetched within its follow-up window."""
    current_slot = fetches.select("appid", "slot", "last_at")
    next_slot = fetches.select(
        "appid", (F.col("slot") - FOLLOWUP_WINDOW_MICROS).alias("slot"), "first_at"
    )
    fetch_bounds = current_slot.join(next_slot, ["appid", "slot"], "full")
    is_in_window = (F.col("last_at") >= F.col("at")) | (
        F.col("first_at") <= F.col("at") + FOLLOWUP_WINDOW_MICROS
    )
    joined = join_lookup(requests, fetch_bounds, ["appid", "slot"])
    return joined.select(
        *requests.columns, is_in_window.eqNullSafe(True).alias("served")
    )


def _aggregate_by_slot(fetches: DataFrame) -> DataFrame:
    return fetches.groupBy("appid", "slot").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )


def consume_replies(
    library_replies: DataFrame, detail_replies: DataFrame, folder: Folder
) -> None:
    """Match requests to fetches in each micro-batch. Either stream may run ahead or deliver late data.

    Both streams are appended to logs, and each batch recomputes the counts for replies in the slots it affects. The
    slot filter is pushed down to the log scans, which skip all other files using their statistics.
    """
    requests = BatchFolder(folder / "requests", REQUESTS_SCHEMA)
    fetches = BatchFolder(folder / "fetches", FETCHES_SCHEMA)

    def process_batch(batch_name: str, events: DataFrame) -> None:
        is_request = F.col("reply_id").isNotNull()
        events = events.select("*", _slot_start())
        requests.append(batch_name, events.filter(is_request))
        fetches.append(
            batch_name,
            _aggregate_by_slot(
                events.filter(~is_request).selectExpr(
                    "*", "at AS first_at", "at AS last_at"
                )
            ),
        )

        # Safe to collect: the number of slots is bounded by the date range, not the row count.
        slots, fetch_slots = events.agg(
            F.collect_set("slot"), F.collect_set(F.when(~is_request, F.col("slot")))
        ).first()
        affected_slots = {
            *slots,
            *(slot - FOLLOWUP_WINDOW_MICROS for slot in fetch_slots),
        }
        lookup_slots = affected_slots | {
            slot + FOLLOWUP_WINDOW_MICROS for slot in affected_slots
        }
        fetch_bounds = _aggregate_by_slot(
            fetches.read().filter(F.col("slot").isin(*lookup_slots))
        )
        flagged_requests = mark_served(
            requests.read().filter(F.col("slot").isin(*affected_slots)).distinct(),
            fetch_bounds,
        )
        by_reply = flagged_requests.groupBy("reply_id", "account_id")
        counts = by_reply.agg(
            F.count("*").alias("games"), F.count_if("served").alias("served")
        )
        followup_table(folder).upsert(batch_name, counts)

    event_stream = _extract_requests(library_replies).unionByName(
        _extract_successful_fetches(detail_replies), allowMissingColumns=True
    )
    process_staged_batches(event_stream, folder, process_batch)


def stream_details_followup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Track whether the games in each owned-games reply have their store document fetched within 12 hours.

    Each run processes the new files in both reply tables. Returns one row per owned-games reply, with its game
    count and the number ``served`` in time.
    """
    dataset = StreamingDataset(spark, data_dir, batch_bytes)
    folder = resolve_output_folder(spark, out_dir) / "streams" / "followup"
    consume_replies(dataset.library_replies, dataset.detail_replies, folder)
    return followup_table(folder).read()
