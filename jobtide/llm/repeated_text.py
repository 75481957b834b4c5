"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

Searching each shard's suffix array for every other shard would be quadratic. Instead, text is
partitioned into buckets by content-defined anchors, so all copies of a window land in one bucket.
Excerpts whose anchor occurs only once cannot contain duplicates and are filtered out. Each task
indexes a bucket shard by shard and merges the shards using binary search. Hashes are only used
for partitioning: bytes are compared before anything is removed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.binding import bind
from jobtide.llm.anchors import find_excerpts
from jobtide.llm.arrays import to_list_array, get_string_buffers, run_start_mask
from jobtide.llm.sifting import apply_bloom_filter
from jobtide.llm.suffix_arrays import find_windows
from jobtide.llm.tasks import checkpoint, map_groups, map_partitions, map_values
from jobtide.operators.joins import lookup_join
from jobtide.operators.parallel import ensure_parallelism

# Texts are keyed by document id and a content hash, which distinguishes texts that share an id.
_TEXT_KEY = ["id", "version"]


@dataclass(frozen=True)
class PartitionConfig:
    """Bucket and shard sizing. These settings do not affect the result."""

    bucket_bytes: int = 2 << 20
    shard_bytes: int = 1 << 19
    # Anchors more frequent than this are salted across several buckets.
    excerpts_per_anchor: int = 2_048


def _find_shared_excerpts(
    segments: DataFrame, length: int, anchor_size: int
) -> DataFrame:
    """Return, per segment, the locations of excerpts whose anchor occurs more than once."""

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for chunk in find_excerpts(batch["data"], length, anchor_size):
                keys = {
                    name: batch[name].take(chunk.rows) for name in (*_TEXT_KEY, "start")
                }
                locations = {"skip": chunk.starts, "size": chunk.sizes}
                yield keys | locations | {
                    "anchor": chunk.anchors,
                    "occurrences": chunk.occurrences,
                }

    schema = "id bigint, version int, start int, anchor bigint, skip int, size int, occurrences int"
    excerpts = checkpoint(
        map_partitions(ensure_parallelism(segments), extract_excerpts, schema)
    )
    anchor_counts = excerpts.groupBy("anchor").agg(F.sum("occurrences").alias("count"))
    shared = checkpoint(anchor_counts.filter("count > 1"))
    location = F.struct("anchor", "count", "skip", "size")
    return checkpoint(
        lookup_join(
            apply_bloom_filter(excerpts, shared, "anchor"),
            shared,
            "anchor",
            row_id="id",
            counts=shared,
        )
        .groupBy(*_TEXT_KEY, "start")
        .agg(F.collect_set(location).alias("places"), F.sum("size").alias("bytes"))
    )


def _get_covered_ranges(
    starts: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the excerpt index and relative byte range of each run of consecutive windows."""
    rows = np.searchsorted(offsets, starts, side="right") - 1
    run_indices = np.flatnonzero(
        run_start_mask(starts - np.arange(len(starts))) | run_start_mask(rows)
    )
    range_starts = starts[run_indices] - offsets[rows[run_indices]]
    return (
        rows[run_indices],
        range_starts,
        range_starts + np.diff(run_indices, append=len(starts)) + length - 1,
    )


def _search_bucket(excerpts: pa.RecordBatch, length: int, shard_bytes: int) -> dict:
    """Find repeated spans in one bucket. Identical excerpts match in full and are indexed once."""
    encoded = excerpts["data"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    _, first_rows, counts = np.unique(codes, return_index=True, return_counts=True)
    data, offsets = get_string_buffers(encoded.dictionary)
    sizes = np.diff(offsets)
    windows = find_windows(data, sizes, length, shard_bytes)

    is_salted = np.repeat(np.asarray(excerpts["is_spread"])[first_rows], sizes)
    unresolved = _get_covered_ranges(
        windows.distinct[is_salted[windows.distinct]], offsets, length
    )
    unresolved_data = [
        data[offsets[i] :][start:end].tobytes() for i, start, end in zip(*unresolved)
    ]
    ranges = [
        (first_rows[indices], range_starts, range_ends)
        for indices, range_starts, range_ends in (
            unresolved,
            _get_covered_ranges(windows.repeated, offsets, length),
        )
    ]
    duplicate_rows = np.flatnonzero(counts[codes] > 1)
    ranges.append(
        (duplicate_rows, np.zeros_like(duplicate_rows), sizes[codes[duplicate_rows]])
    )

    rows, range_starts, range_ends = map(np.concatenate, zip(*ranges))
    excerpt_starts = excerpts["start"].to_numpy()[rows]
    return {
        **{name: excerpts[name].take(rows) for name in _TEXT_KEY},
        "start": excerpt_starts + range_starts,
        "end": excerpt_starts + range_ends,
        "data": unresolved_data + [None] * (len(rows) - len(unresolved_data)),
    }


def _search(
    segments: DataFrame, length: int, anchor_size: int, config: PartitionConfig
) -> DataFrame:
    """Return repeated spans (with null ``data``) and the segments that need a second pass.

    Excerpts of a salted anchor can't be resolved within one bucket, so each bucket emits one copy
    of each of their distinct windows. Anchors that span a whole window are never salted.
    """
    candidates = _find_shared_excerpts(segments, length, anchor_size)
    num_partitions = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_bytes = candidates.agg(F.sum("bytes")).first()[0] or 0
    num_buckets = max(math.ceil(total_bytes / config.bucket_bytes), 2 * num_partitions)
    num_salts = F.ceil(F.col("count") / config.excerpts_per_anchor)
    if anchor_size == length:
        num_salts = F.lit(1)
    salt = F.pmod(F.xxhash64("id", "skip"), num_salts)
    excerpts = (
        apply_bloom_filter(segments, candidates, "id")
        .join(candidates, [*_TEXT_KEY, "start"])
        .select(
            *_TEXT_KEY, "start", F.inline(bind(F.col("data"), _attach_excerpt_content))
        )
        .filter(F.octet_length("content") == F.col("size"))
        .select(
            *_TEXT_KEY,
            F.pmod(F.xxhash64("anchor", salt), F.lit(num_buckets)).alias("bucket"),
            (F.col("start") + F.col("skip")).alias("start"),
            F.col("content").alias("data"),
            (num_salts > 1).alias("is_spread"),
        )
    )
    search_bucket = partial(
        _search_bucket, length=length, shard_bytes=config.shard_bytes
    )
    schema = "id bigint, version int, start int, end int, data binary"
    return checkpoint(map_groups(excerpts, ["bucket"], search_bucket, schema))


def _attach_excerpt_content(data: Column) -> Column:
    """Add each excerpt's bytes to its entry in ``places`` as a ``content`` field.

    ``data`` must be bound, or Spark would copy the whole text out of its row for every excerpt.
    """

    def with_content(location: Column) -> Column:
        return location.withField(
            "content", data.substr(location["skip"] + 1, location["size"])
        )

    return F.transform("places", with_content)


def _merge_spans(spans: pa.ListArray) -> pa.ListArray:
    """Merge overlapping or adjacent spans within each list."""
    row_prefixes = np.repeat(np.arange(len(spans)), spans.value_lengths()) << 32
    starts, ends = (
        np.sort(row_prefixes + bound.to_numpy()) for bound in spans.flatten().flatten()
    )
    is_first = starts > np.append(-1, ends[:-1])
    starts = starts[is_first]
    ends = ends[np.roll(is_first, -1)]
    bounds = [starts.astype(np.int32), ends.astype(np.int32)]
    sizes = np.bincount(starts >> 32, minlength=len(spans))
    return to_list_array(pa.StructArray.from_arrays(bounds, ["start", "end"]), sizes)


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.octet_length(data)))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: data.substr(start + 1, end - start).cast("string"),
    )
    # Casting between binary and string preserves all bytes, even if a character was split.
    return F.array_join(gaps, "").cast("binary")


def remove_repeats(
    documents: DataFrame, length: int = 200, config: PartitionConfig = PartitionConfig()
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    For every row, returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, as
    ``start`` and exclusive ``end`` UTF-8 byte offsets into ``text``) and ``kept``, the remaining
    bytes. ``kept`` may contain partial characters, which ``make_valid_utf8`` replaces. All
    occurrences of a passage are removed, including the first.

    Matches never cross documents, but may overlap within one. Null text is treated as empty.
    Every row counts as an occurrence regardless of its id, so duplicate rows of at least
    ``length`` bytes have all their text removed.
    """
    texts = documents.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text")).alias("id"),
        F.hash("text").alias("version"),
        F.coalesce("text", F.lit("")).cast("binary").alias("data"),
    )
    segments = texts.select(*_TEXT_KEY, F.lit(0).alias("start"), "data")
    first_pass = _search(segments, length, math.ceil(length / 3), config)
    spans = first_pass.filter("data IS NULL")
    unresolved = first_pass.filter("data IS NOT NULL").select(*segments.columns)
    if not unresolved.isEmpty():
        spans = spans.unionByName(_search(unresolved, length, length, config))

    grouped = spans.groupBy(*_TEXT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    span_type = "array<struct<start: int, end: int>>"
    merged = grouped.withColumn(
        "spans", map_values(grouped, _merge_spans, span_type, F.col("spans"))
    )
    removed_spans = F.coalesce("spans", F.array().cast(span_type))
    return texts.join(checkpoint(merged), _TEXT_KEY, "left").select(
        "doc_id",
        F.octet_length("data").cast("bigint").alias("n_bytes"),
        removed_spans.alias("spans"),
        bind(F.col("data"), lambda data: _remove_spans(data, removed_spans)).alias(
            "kept"
        ),
    )
