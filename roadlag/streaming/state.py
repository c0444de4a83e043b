"""Stateful streaming operators for deduplicating entries and detecting changes between polls."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, window
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadlag.functions import exprs
from roadlag.operators.polls import REPORT_DEDUP_KEY
from roadlag.schemas import REPORT_KEY
from roadlag.sources.feed import parse_snapshots, parse_valid_reports

# Window size and watermark delay: a key stays in state for at least this long after its arrival window ends.
MEMORY = "5 minutes"

# xxhash64 skips nulls, so include a null flag for each column.
SIGHTING_HASH = (
    f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in REPORT_DEDUP_KEY)})"
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_POLL_COMPARISON_SCHEMA = {
    "feed_id": "string",
    "polled": "bigint",
    "is_usable": "boolean",
    "is_late": "boolean",
    "n_pulled": "bigint",
    "n_new": "bigint",
    "uncompared": "array<bigint>",
}


def deduplicate_stream(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on `keys`, keeping the first entry by poll_ts, feed_id and entry_num for each new key.

    The watermark uses the batch start time, so no entry is dropped as late. A key that reappears in a later `MEMORY`
    window is emitted again. `dropDuplicatesWithinWatermark` is not used because it keeps an arbitrary duplicate.
    """
    value_columns = ", ".join(name for name in entries.columns if name not in keys)
    first_entry_expr = (
        f"min_by(struct({value_columns}), struct(poll_ts, feed_id, entry_num)) AS entry"
    )
    return (
        entries.withColumn("arrived_at", current_timestamp())
        .withWatermark("arrived_at", MEMORY)
        .groupBy(*keys, window("arrived_at", MEMORY))
        .agg(
            *exprs(
                first_entry_expr,
                "min(arrived_at) = max(arrived_at) AS has_just_arrived",
            )
        )
        .where("has_just_arrived")
        .select(*keys, "entry.*")
    )


def arriving_reports(snapshots: DataFrame) -> DataFrame:
    """Parse valid reports from a snapshot stream and drop duplicates with `deduplicate_stream`."""
    return deduplicate_stream(parse_valid_reports(snapshots), REPORT_KEY).drop(
        "entry_num"
    )


def compared_polls(snapshots: DataFrame) -> DataFrame:
    """Compute is_usable, is_late, n_pulled and n_new (entries absent from the feed's previous snapshot) per poll.

    The state holds each feed's latest usable snapshot. A usable snapshot that is no newer is flagged is_late.
    Late snapshots and a feed's first snapshot have no known predecessor: all their entries count as new, and
    their `SIGHTING_HASH` values are listed in `uncompared`.
    """
    hashed_entries = parse_snapshots(snapshots).selectExpr(
        "feed_id",
        f"bigint(CAST(poll_ts - {_EPOCH} AS decimal(18,6)) * 1000000) AS polled",
        "coalesce(entry_num, -1) AS entry_num",
        "is_usable",
        f"{SIGHTING_HASH} AS sighting",
    )
    output_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _POLL_COMPARISON_SCHEMA.items()
    )
    return (
        hashed_entries.groupBy("feed_id")
        .applyInPandasWithState(
            _compare_polls,
            output_schema,
            "polled bigint, fleet binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .selectExpr(
            "feed_id",
            f"{_EPOCH} + polled * INTERVAL 1 MICROSECOND AS poll_ts",
            "* EXCEPT (feed_id, polled)",
        )
    )


def _compare_polls(
    key: tuple, parts: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Compare one feed's polls in a micro-batch in time order. Uses 21 bytes per entry, bounded by the batch size."""
    latest_ts, latest_hashes = state.get if state.exists else (None, b"")
    entries = pd.concat(pdf.drop(columns="feed_id") for pdf in parts).drop_duplicates(
        ["polled", "entry_num"]
    )
    results = []
    for poll_ts, poll in entries.groupby("polled"):
        hashes = poll["sighting"].to_numpy()[poll["entry_num"].to_numpy() >= 0]
        is_usable = bool(poll["is_usable"].iloc[0])
        is_newest = latest_ts is None or poll_ts > latest_ts
        n_new, uncompared = len(hashes), hashes
        if is_newest and latest_ts is not None:
            n_new = np.isin(
                hashes, np.frombuffer(latest_hashes, np.int64), invert=True
            ).sum()
            uncompared = hashes[:0]
        results.append(
            (
                *key,
                poll_ts,
                is_usable,
                is_usable and not is_newest,
                len(hashes),
                n_new,
                uncompared.tolist(),
            )
        )
        if is_usable and is_newest:
            latest_ts = int(poll_ts)
            latest_hashes = hashes.tobytes()
    if latest_ts is not None:
        state.update((latest_ts, latest_hashes))
    yield pd.DataFrame(results, columns=list(_POLL_COMPARISON_SCHEMA))
