"""Exact substring deduplication: remove long repeated byte sequences (Lee et al., 2022).

A suffix array of the whole corpus would not fit on one machine, and isn't needed: equal windows
share an anchor (see `segments`), so only segments with the same anchor must be co-located. Segments
are first counted by hash, without their bytes. Identical segments are deduplicated, and segments
with a unique anchor need no comparison. The rest are shuffled by anchor, and each task builds
suffix arrays for one size-bounded collection of them at a time (see `collection_bwt`).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
)

from tallyhall.llm.arrays import split_text_batches, rebatch_by_key
from tallyhall.llm.segments import cut_segments, find_duplicate_windows
from tallyhall.llm.tables import text_key, text_or_empty
from tallyhall.operators.skew import join_skewed_to_aggregate
from tallyhall.sources.scratch import ScratchScope, materialize

# Approximate number of segment bytes that a task indexes at a time.
_COLLECTION_BYTES = 4 << 20

# Segments of a skewed anchor are split again, with the anchor candidates reduced by this factor.
_NARROWING = 16

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def remove_repeated_substrings(
    docs: DataFrame, window: int = 400, max_per_anchor: int = 2_000
) -> DataFrame:
    """Remove every UTF-8 byte covered by a `window`-byte substring that occurs more than once.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross document boundaries. Each output row has `doc_id`, `n_bytes`, the maximal
    `removed` spans as byte offsets (`start`, `stop`), the remaining `kept_bytes`, and those bytes
    decoded as `text`, dropping characters split by a span boundary.

    Anchors with more than `max_per_anchor` distinct segments are split using longer anchors, which
    doesn't affect the result. Null text is treated as empty, and text shorter than the window is
    unchanged. Every row is a separate document, even with a null id, so duplicate rows count as
    repeats. Empty input returns no rows, and other columns are ignored.
    """
    if window < 2:
        raise ValueError("window must be at least 2 bytes")
    texts = docs.select(
        text_key().alias("key"), text_or_empty().cast("binary").alias("data")
    )
    spans = _find_repeated_spans(
        texts, window, max(window * 16 // 25, 1), max_per_anchor
    )
    spans_by_key = spans.groupBy("key").agg(
        collect_list(array("start", "stop")).alias("spans")
    )
    texts_with_spans = texts.join(spans_by_key, "key", "left").select(
        "key.doc_id",
        col("data").alias("text"),
        flatten(sort_array("spans")).alias("spans"),
    )
    return texts_with_spans.mapInArrow(
        _remove_spans,
        """doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, stop: bigint>>,
        kept_bytes binary, text string""",
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, choices: int, max_per_anchor: int
) -> DataFrame:
    """Return spans (`key`, `start`, `stop`) that together cover all repeated windows."""
    key_field = f"key {texts.schema['key'].dataType.simpleString()}"
    with ScratchScope(texts.sparkSession) as scratch:
        bigint_fields = (
            f"{name} bigint"
            for name in ("start", "length", "lead", "anchor", "content")
        )
        split_texts = partial(cut_segments, window=window, choices=choices)
        segments = scratch.materialize(
            texts.mapInArrow(split_texts, ", ".join([key_field, *bigint_fields])),
            "segments",
        )
        shared = scratch.materialize(
            _find_shared_anchor_segments(segments), "shared-segments"
        )
        duplicates = segments.join(
            shared.filter("copies > 1"), ["anchor", "content"], "left_semi"
        )
        spans = duplicates.selectExpr("key", "start", "start + length AS stop")

        candidates = scratch.materialize(
            _with_segment_bytes(shared.filter("rivals > 1"), texts), "rivals"
        )
        # When choices == 1, the anchor is the whole window, so it has only one distinct segment.
        is_skewed = lit(choices > 1) & (col("rivals") > max_per_anchor)
        by_anchor = (
            candidates.filter(~is_skewed)
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        find_spans = partial(
            _index_collections, window=window, folder=scratch.path("suffix-arrays")
        )
        spans = spans.union(
            by_anchor.mapInArrow(find_spans, f"{key_field}, start bigint, stop bigint")
        )

        skewed = candidates.filter(is_skewed).select(
            struct("key", "start").alias("key"), "data"
        )
        if not skewed.isEmpty():
            relative_spans = _find_repeated_spans(
                skewed, window, max(choices // _NARROWING, 1), max_per_anchor
            )
            absolute_spans = relative_spans.selectExpr(
                "key.key", "key.start + start", "key.start + stop"
            )
            spans = spans.union(absolute_spans)
        return materialize(spans.distinct(), "repeated-spans")


def _find_shared_anchor_segments(segments: DataFrame) -> DataFrame:
    """Return one occurrence of each distinct segment whose anchor occurs more than once.

    `copies` counts its occurrences, and `rivals` counts the distinct segments with its anchor.
    """
    repeated_anchors = (
        segments.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    distinct_segments = (
        join_skewed_to_aggregate(segments, repeated_anchors, "anchor")
        .groupBy("anchor", "content")
        .agg(
            count("*").alias("copies"),
            F.min(struct("key", "start", "length", "lead")).alias("place"),
        )
    )
    counts_by_anchor = distinct_segments.groupBy("anchor").agg(
        count("place").alias("rivals")
    )
    with_counts = join_skewed_to_aggregate(
        distinct_segments, counts_by_anchor, "anchor"
    )
    return with_counts.select("anchor", "content", "copies", "rivals", "place.*")


def _with_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each segment's bytes as `data`, joining each text once regardless of its segment count."""
    segment = struct("anchor", "rivals", "start", "length", "lead")
    segments_by_key = segments.groupBy("key").agg(
        collect_list(segment).alias("segments")
    )
    joined = texts.join(segments_by_key, "key").dropDuplicates(["key"])
    segment_bytes = expr("substring(data, int(start) + 1, int(length))")
    return (
        joined.select("key", "data", inline("segments"))
        .withColumn("data", segment_bytes)
        .drop("length")
    )


def _index_collections(
    batches: Iterator[pa.RecordBatch], window: int, folder: str
) -> Iterator[pa.RecordBatch]:
    for collection in rebatch_by_key(batches, "anchor", "data", _COLLECTION_BYTES):
        yield find_duplicate_windows(collection, window, folder)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        texts = batch["text"].to_pylist()
        removed_spans = [
            _merge_spans(spans.values) if spans.is_valid else []
            for spans in batch["spans"]
        ]
        kept_bytes = [
            _bytes_outside_spans(text, spans)
            for text, spans in zip(texts, removed_spans)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "removed": pa.array(removed_spans, _SPANS_TYPE),
                "kept_bytes": pa.array(kept_bytes, pa.binary()),
                "text": pa.array(
                    [data.decode(errors="ignore") for data in kept_bytes], pa.string()
                ),
            }
        )


def _merge_spans(starts_and_stops: pa.Array) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    starts, stops = starts_and_stops.to_numpy().reshape(-1, 2).T
    max_stops = np.maximum.accumulate(stops)
    gaps = np.flatnonzero(starts[1:] > max_stops[:-1])
    return list(
        zip(
            starts[np.append(0, gaps + 1)].tolist(),
            max_stops[np.append(gaps, -1)].tolist(),
        )
    )


def _bytes_outside_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
