"""Exactly-once sinks for streaming queries with incrementally updated results."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from jobtide.session import sql_defaults
from jobtide.sources.files import Location
from jobtide.sources.store import Draft, ResumeError, Store

# Late data must not be dropped, so state is never evicted and has to be stored off-heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table that avoids a full rewrite on every batch.

    ``merge`` reduces rows to one per key and must give the same result however they are batched.
    Compaction follows the carries of a binary counter: after n batches there are at most
    log2(n) + 1 parts, and each row has been rewritten at most that many times.
    """

    name: str
    merge: Callable[[DataFrame], DataFrame]

    def add(self, store: Store, draft: Draft, df: DataFrame, batch_id: int) -> None:
        """Write the batch to ``draft``, merging in any recent parts due for compaction."""
        paths = store.paths(self.name) if self.name in store else []
        num_retained = (batch_id + 1).bit_count() - 1
        if paths[num_retained:]:
            df = df.union(
                store.read(self.name, paths[num_retained:]).select(df.columns)
            )
        draft.write(self.name, self.merge(df), keep=paths[:num_retained])

    def read(self, store: Store) -> DataFrame:
        """Read the merged table as of the last committed batch."""
        df = store.read(self.name)
        return self.merge(df) if len(store.paths(self.name)) > 1 else df


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _checkpoint_location(store: Store, name: str) -> Location:
    return Location(store.spark, f"{store.root}/_checkpoints/{name}")


def start(
    writer: DataStreamWriter, store: Store, name: str, every: str | None
) -> StreamingQuery:
    """Start the streaming query ``name``, or resume it from its checkpoint in ``store``.

    ``every`` is the trigger interval, such as "1 minute". If it is None, the query processes
    all available files and then stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint = str(_checkpoint_location(store, name))
    # A query copies the session config at startup, so the caller's config can then be restored.
    with _temporary_conf_defaults(
        store.spark, _STATE_DEFAULTS | sql_defaults(store.spark)
    ):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def publish_batches(
    changes: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[Store, Draft, DataFrame, int], None],
    every: str | None,
    mode: str = "update",
) -> StreamingQuery:
    """Start a query that commits one ``store`` version per batch, written by ``write_batch``.

    The batch ID is committed with the tables, which makes writes idempotent when Spark replays
    a batch after a restart.
    """
    progress_key = f"{name}_batch"
    if progress_key in store.notes and not _checkpoint_location(store, name).exists():
        raise ResumeError(f"{store.root} has lost the checkpoint of {name}")

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get(progress_key, -1):
            # A replayed batch must still be evaluated so that Spark saves its state.
            batch_df.write.format("noop").mode("append").save()
            return
        draft = store.draft()
        write_batch(store, draft, batch_df, batch_id)
        draft.commit(**{progress_key: batch_id})

    return start(
        changes.writeStream.outputMode(mode).foreachBatch(commit_batch),
        store,
        name,
        every,
    )
