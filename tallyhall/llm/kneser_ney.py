"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) stored as a table.

A text's log-probability under this model decomposes into a sum. Every token contributes the
unknown-word log-probability, and every n-gram found in the model adds a fixed weight: its gain over
backing off, plus its own log back-off weight as the context of the next token.

The table stores counts, which are far more compact than weights (see `ngram_counts`). Texts are
scored in batches: a batch's distinct n-grams are joined to the table's shards, and the matches are
returned to the batch, where the weights are computed. The table itself is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, pmod, posexplode, xxhash64

from tallyhall.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    count_per_segment,
    concat_aranges,
    flatten_bytes,
    from_binary_array,
    is_run_start,
    argsort_hashes,
    split_text_batches,
)
from tallyhall.llm.ngram_counts import (
    NgramLayout,
    count_ngrams,
    frequencies,
    hash_padded_tokens,
    estimate_partition_count,
    plan_passes,
    unpack_entries,
)
from tallyhall.llm.tables import select_id_and_text
from tallyhall.sources.scratch import materialize

# Weights are fixed-point integers in millionths of a nat, so their sum is independent of row order.
_UNITS = 1_000_000

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Smoothing terms for an unseen n-gram.
_DEFAULT_TERMS = (0.0, 1.0, 1.0)

# Each pass rescans the texts and the model, so the pass count is capped regardless of corpus size.
_BATCHES_PER_PASS, _MAX_PASSES = 20, 8

# Maps each length to the sorted keys and smoothing terms of the most frequent n-grams.
_HotNgrams = Mapping[int, tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Smoothing:
    """The `discounts` by n-gram length, the `uniform` word probability, and empty-context terms."""

    discounts: Mapping[int, tuple[float, ...]]
    uniform: float
    total: int
    backoff: float

    def terms(
        self, length: int, counters: Sequence[np.ndarray], indices: np.ndarray
    ) -> np.ndarray:
        """Return the discounted count, context total and back-off weight of each selected entry."""
        count, *context_counts = (
            counter[indices].astype(np.int64) for counter in counters
        )
        terms = np.ones((len(count), len(_DEFAULT_TERMS)))
        terms[:, 0] = count - np.take((0, *self.discounts[length]), count, mode="clip")
        if context_counts:
            total, *continuations = context_counts
            discount_mass = sum(
                d * n for d, n in zip(self.discounts[length + 1], continuations)
            )
            terms[:, 1] = np.maximum(total, 1)
            np.divide(discount_mass, total, out=terms[:, 2], where=total > 0)
        return terms


@dataclass(frozen=True)
class LanguageModel:
    """The `count_ngrams` table and the parameters needed to convert its counts to probabilities."""

    ngrams: DataFrame
    layout: NgramLayout
    smoothing: Smoothing

    @property
    def order(self) -> int:
        """The maximum n-gram length."""
        return self.layout.order

    @property
    def unknown(self) -> float:
        """The log-probability of an out-of-vocabulary word."""
        return math.log(self.smoothing.uniform * self.smoothing.backoff)


def discounts(count_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from how many n-grams have counts of 1 to 4."""
    n = [count_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return _FALLBACK_DISCOUNTS
    ratio = n[1] / (n[1] + 2 * n[2])
    estimates = tuple(k - (k + 1) * ratio * n[k + 1] / n[k] for k in (1, 2, 3))
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def train(texts: DataFrame, order: int = 3) -> LanguageModel:
    """Train a model, treating each row's `text` as one word sequence followed by an end token.

    Case and punctuation are preserved. With no training text, every token has probability 1.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    ngrams, layout = count_ngrams(texts, order)
    return LanguageModel(ngrams, layout, _estimate_smoothing(ngrams))


def log_probabilities(
    docs: DataFrame, model: LanguageModel, max_hot: int = 1 << 20
) -> DataFrame:
    """Return `n_tokens` and `log_probability` (in nats), summed over the rows of each `doc_id`.

    Most batches would look up the frequent n-grams, so up to `max_hot` of them are broadcast
    instead; this does not affect results. A large corpus is scored in multiple passes to limit the
    number of shuffle files held at once. Each pass rescans `docs`, which must be deterministic.
    """
    hot_ngrams = docs.sparkSession.sparkContext.broadcast(
        _collect_hot_ngrams(model, max_hot)
    )
    texts = select_id_and_text(docs)
    n_batches = estimate_partition_count(texts)
    texts = texts.withColumn("batch", pmod(xxhash64("doc_id", "text"), lit(n_batches)))
    scores = []
    for batch_ids in plan_passes(n_batches, _BATCHES_PER_PASS, _MAX_PASSES):
        pass_texts = texts.filter(col("batch").between(batch_ids[0], batch_ids[-1]))
        scores.append(
            materialize(_score_texts(pass_texts, model, hot_ngrams), "scores")
        )
    log_prob = F.sum("weight") / _UNITS + F.sum("n_tokens") * model.unknown
    by_id = reduce(DataFrame.union, scores).groupBy("doc_id")
    return by_id.agg(
        F.sum("n_tokens").alias("n_tokens"), log_prob.alias("log_probability")
    )


def _estimate_smoothing(ngrams: DataFrame) -> Smoothing:
    by_count = array(*(F.sum(get("by_count", count)) for count in range(6))).alias(
        "by_count"
    )
    totals = ngrams.groupBy("length").agg(F.sum("total").alias("total"), by_count)
    stats = {row.length: row for row in totals.collect()}
    discounts_by_length = {
        n: discounts(dict(enumerate(row.by_count))) for n, row in stats.items()
    }
    if not stats:
        return Smoothing(discounts_by_length, uniform=1.0, total=1, backoff=1.0)
    total, (_, n1, n2, *n3_plus) = stats[1].total, stats[1].by_count
    count_of_counts = n1, n2, sum(n3_plus)
    backoff = (
        sum(d * n for d, n in zip(discounts_by_length[1], count_of_counts)) / total
    )
    return Smoothing(
        discounts_by_length, 1 / (sum(count_of_counts) + 1), total, backoff
    )


def _collect_hot_ngrams(model: LanguageModel, max_hot: int) -> _HotNgrams:
    min_frequency = _find_hot_threshold(model.ngrams, max_hot)
    filter_hot = partial(
        _filter_frequent_ngrams, smoothing=model.smoothing, least=min_frequency
    )
    hot_ngrams = model.ngrams.mapInArrow(
        filter_hot, "length int, shard int, keys binary, terms binary"
    )
    hot_ngrams = hot_ngrams.toArrow().sort_by("shard")
    by_length = {n: _filter_by_length(hot_ngrams, n) for n in range(1, model.order + 1)}
    return {
        n: (from_binary_array(rows["keys"], np.uint64), _decode_terms(rows))
        for n, rows in by_length.items()
    }


def _find_hot_threshold(ngrams: DataFrame, max_hot: int) -> int:
    """Return the lowest power-of-two frequency (>= 2) that at most `max_hot` n-grams reach."""
    histogram = dict(
        ngrams.select(posexplode("by_frequency")).groupBy("pos").sum("col").collect()
    )
    exponents = (
        p
        for p in range(1, 63)
        if sum(n for k, n in histogram.items() if k >= p) <= max_hot
    )
    return 1 << next(exponents)


def _filter_frequent_ngrams(
    batches: Iterator[pa.RecordBatch], smoothing: Smoothing, least: int
) -> Iterator[pa.RecordBatch]:
    for row in (batch.slice(n, 1) for batch in batches for n in range(len(batch))):
        keys, *counters = unpack_entries(row["entries"][0])
        indices = np.flatnonzero(frequencies(counters) >= least)
        terms = smoothing.terms(row["length"][0].as_py(), counters, indices)
        values = {
            "keys": to_binary_array(keys[indices], [0]),
            "terms": to_binary_array(terms, [0]),
        }
        yield pa.record_batch(
            {"length": row["length"], "shard": row["shard"], **values}
        )


def _score_texts(
    texts: DataFrame, model: LanguageModel, hot_ngrams: Broadcast
) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens` and total n-gram weight."""
    layout, smoothing = model.layout, model.smoothing
    batches = texts.repartition("batch").groupBy("batch")
    requests = batches.applyInArrow(
        lambda batch: _build_lookup_requests(batch, layout, hot_ngrams.value),
        "batch bigint, length int, shard int, first bigint, low binary, high binary",
    )
    cogrouped = requests.groupBy("length", "shard").cogroup(
        model.ngrams.groupBy("length", "shard")
    )
    responses = cogrouped.applyInArrow(
        lambda shard_requests, shard: _lookup_in_shard(
            shard_requests, shard, smoothing
        ),
        "batch bigint, length int, first bigint, is_known binary, terms binary",
    )
    return batches.cogroup(responses.groupBy("batch")).applyInArrow(
        lambda batch, results: _score_batch(
            batch, results, layout, smoothing, hot_ngrams.value
        ),
        "doc_id bigint, n_tokens bigint, weight bigint",
    )


def _ngram_keys(
    batch: pa.Table, layout: NgramLayout
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the keys of the n-grams ending at each position, by length, and the sequence lengths.

    A text's sequence consists of its start token, its words and its end token.
    """
    parts, lengths = [], range(1, layout.order + 1)
    for chunk in split_text_batches(batch.to_batches()):
        tokens, offsets = hash_padded_tokens(chunk["text"], layout.order)
        ngrams = sliding_window_view(tokens, layout.order)
        seq_lengths = np.diff(offsets) - layout.order + 1
        indices = np.repeat(offsets[:-1], seq_lengths) + concat_aranges(seq_lengths)
        parts.append(
            [*(layout.keys(ngrams[:, -n:])[indices] for n in lengths), seq_lengths]
        )
    *keys_by_length, seq_lengths = map(np.concatenate, zip(*parts))
    return keys_by_length, seq_lengths


def _build_lookup_requests(
    batch: pa.Table, layout: NgramLayout, hot_ngrams: _HotNgrams
) -> pa.Table:
    """Group a batch's distinct non-hot keys by shard. `first` is each row's starting key offset."""
    requests = []
    for length, keys in enumerate(_ngram_keys(batch, layout)[0], 1):
        keys.sort()
        keys = keys[is_run_start(keys)]
        keys = keys[~_find(keys, hot_ngrams[length][0])[0]]
        shards = layout.shard_of(keys)
        starts = np.flatnonzero(is_run_start(shards))
        columns = {
            "batch": pa.repeat(batch["batch"][0], len(starts)),
            "length": np.full(len(starts), length, np.int32),
            "shard": shards[starts],
            "first": starts,
            **_delta_encode(keys, starts),
        }
        requests.append(pa.table(columns))
    return pa.concat_tables(requests)


def _delta_encode(keys: np.ndarray, starts: np.ndarray) -> dict[str, pa.Array]:
    """Delta-encode each row of sorted keys and split the values into `low` and `high` bits.

    The 16 high bits of a delta are nearly always zero, so they compress well in the shuffle.
    """
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[starts] = keys[starts]
    low, high = np.hsplit(deltas.view(np.uint16).reshape(-1, 4), [3])
    return {"low": to_binary_array(low, starts), "high": to_binary_array(high, starts)}


def _delta_decode(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode rows from `_delta_encode` into concatenated keys and each row's start offset."""
    high, offsets = flatten_bytes(rows["high"].combine_chunks())
    low = from_binary_array(rows["low"], np.uint16).reshape(-1, 3)
    offsets = offsets // 2
    deltas = np.column_stack([low, high.view(np.uint16)]).ravel().view(np.uint64)
    sums, starts = np.cumsum(deltas), offsets[:-1]
    return sums - np.repeat(sums[starts] - deltas[starts], np.diff(offsets)), starts


def _lookup_in_shard(
    requests: pa.Table, shard: pa.Table, smoothing: Smoothing
) -> pa.Table:
    """Return, for each request, a mask of the keys found in the shard and their smoothing terms."""
    responses = requests.select(["batch", "length", "first"])
    if len(requests) and len(shard):
        keys, *counters = unpack_entries(shard["entries"][0])
        requested_keys, starts = _delta_decode(requests)
        is_known, indices = _find(requested_keys, keys)
        terms = smoothing.terms(shard["length"][0].as_py(), counters, indices)
        terms = to_binary_array(
            terms, np.searchsorted(np.flatnonzero(is_known), starts)
        )
        is_known = to_binary_array(is_known, starts)
    else:
        responses = responses.slice(0, 0)
        is_known = terms = pa.array([], pa.binary())
    return responses.append_column("is_known", is_known).append_column("terms", terms)


def _score_batch(
    batch: pa.Table,
    responses: pa.Table,
    layout: NgramLayout,
    smoothing: Smoothing,
    hot_ngrams: _HotNgrams,
) -> pa.Table:
    """Interpolate from unigrams upward at every position and sum the weights for each text."""
    keys_by_length, seq_lengths = _ngram_keys(batch, layout)
    prob = smoothing.uniform
    total = smoothing.total
    backoff = smoothing.backoff
    weights = 0
    for length, keys in enumerate(keys_by_length, 1):
        count, next_total, next_backoff = _resolve_terms(
            keys, _filter_by_length(responses, length), *hot_ngrams[length]
        ).T
        backoff_prob = backoff * prob
        prob = count / total + backoff_prob
        weights += np.rint(np.log(prob / backoff_prob * next_backoff) * _UNITS).astype(
            np.int64
        )
        total = np.roll(next_total, 1)
        backoff = np.roll(next_backoff, 1)
    weights = np.add.reduceat(weights, counts_to_offsets(seq_lengths)[:-1])
    return pa.table(
        {"doc_id": batch["doc_id"], "n_tokens": seq_lengths - 1, "weight": weights}
    )


def _resolve_terms(
    keys: np.ndarray, responses: pa.Table, hot_keys: np.ndarray, hot_terms: np.ndarray
) -> np.ndarray:
    """Resolve terms for a batch's keys of one length from hot n-grams, responses or defaults."""
    sort_order = argsort_hashes(keys)
    inverse = np.empty(len(keys), np.int64)
    keys = keys[sort_order]
    is_first = is_run_start(keys)
    distinct_keys, inverse[sort_order] = keys[is_first], np.cumsum(is_first) - 1
    is_hot, hot_indices = _find(distinct_keys, hot_keys)
    known_indices = np.flatnonzero(is_hot)
    if len(responses):
        is_known, offsets = flatten_bytes(responses["is_known"].combine_chunks())
        shifts = responses["first"].to_numpy() - offsets[:-1]
        matches = np.flatnonzero(is_known) + np.repeat(
            shifts, count_per_segment(is_known, offsets)
        )
        known_indices = np.concatenate(
            [known_indices, np.flatnonzero(~is_hot)[matches]]
        )
    terms = np.concatenate(
        [
            hot_terms.take(hot_indices, axis=0),
            _decode_terms(responses),
            [_DEFAULT_TERMS],
        ]
    )
    term_indices = np.full(len(distinct_keys), len(known_indices))
    term_indices[known_indices] = np.arange(len(known_indices))
    return terms.take(term_indices[inverse], axis=0)


def _find(keys: np.ndarray, sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `keys` present in `sorted_keys` and their indices in `sorted_keys`."""
    indices = np.searchsorted(sorted_keys, keys)
    is_found = (
        sorted_keys.take(indices, mode="clip") == keys
        if len(sorted_keys)
        else np.zeros(len(keys), bool)
    )
    return is_found, indices[is_found]


def _filter_by_length(rows: pa.Table, length: int) -> pa.Table:
    return rows.filter(pa.array(rows["length"].to_numpy() == length))


def _decode_terms(rows: pa.Table) -> np.ndarray:
    return from_binary_array(rows["terms"], np.float64).reshape(-1, len(_DEFAULT_TERMS))
