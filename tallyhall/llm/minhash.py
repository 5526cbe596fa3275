"""Batch computation of word shingles, circulant MinHash LSH bands and exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhall.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    mix64,
    is_run_start,
    split_text_batches,
    rebatch_by_key,
)
from tallyhall.llm.words import TokenizedBatch, window_hashes

# Number of slots that shingles are hashed into; also the size of both permutations.
_SLOTS = 1 << 20

# Process shingles in chunks of this size to bound memory usage on long texts.
_CHUNK_SIZE = 2_048


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts are near-duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `percent` percent. With the default bands, the false negative rate is
    about 3e-6 at 80% similarity and below 1e-8 at 85%.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 5
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("sizes must be positive, and percent from 1 to 100")

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text shorter than `shingle_words` yields a single shingle of all its words. A text with
        no words yields none.
        """
        words = TokenizedBatch.of(pc.ascii_lower(texts))
        width = self.shingle_words
        hashes = words.hashes()
        windows = window_hashes(hashes, width)
        shingle_sets = []
        for start, stop in pairwise(words.borders.tolist()):
            if stop - start >= width:
                shingles = np.sort(windows[start : stop - width + 1])
                shingle_sets.append(shingles[is_run_start(shingles)])
            else:
                shingle_sets.append(
                    window_hashes(hashes[start:stop], max(stop - start, 1))
                )
        return shingle_sets

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace `text` with its shingle set's `n_shingles`, 128-bit `digest` and LSH `buckets`."""
        signer = CirculantSigner(self.bands * self.rows, self.seed)
        for batch in split_text_batches(batches):
            shingle_sets = self.sets(batch["text"])
            signatures = np.array(
                [signer.sign(shingles) for shingles in shingle_sets], np.uint64
            )
            buckets = np.tile(np.arange(self.bands, dtype=np.uint64), len(shingle_sets))
            for coordinates in signatures.reshape(-1, self.rows).T:
                buckets = mix64(buckets * GOLDEN_GAMMA + coordinates)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "version": batch["version"],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "buckets": to_list_array(
                        buckets.view(np.int64), np.full(len(shingle_sets), self.bands)
                    ),
                }
            )

    def list_shingles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each distinct `shingle` per batch with its document count (`owners`) and a `doc_id`.

        Shingles shared by near-duplicates are emitted once per batch rather than once per text.
        """
        for batch in split_text_batches(batches):
            shingle_sets = self.sets(batch["text"])
            ids = np.repeat(batch["doc_id"].to_numpy(), list(map(len, shingle_sets)))
            shingles, first_indices, doc_counts = np.unique(
                np.concatenate(shingle_sets).view(np.int64),
                return_index=True,
                return_counts=True,
            )
            yield pa.record_batch(
                {
                    "doc_id": ids[first_indices],
                    "shingle": shingles,
                    "owners": doc_counts,
                }
            )

    def link_tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield an edge from each non-root `doc_id` to `root`, the minimum connected id in its tile.

        Input rows must be sorted by `tile`.
        """
        for batch in rebatch_by_key(batches, "tile", "text", 1 << 19):
            shingle_sets = [
                shingles
                for chunk in split_text_batches([batch])
                for shingles in self.sets(chunk["text"])
            ]
            ids = batch["doc_id"].to_numpy()
            tiles = batch["tile"].to_numpy()
            roots = ids.copy()
            for start, stop in pairwise(
                [*np.flatnonzero(is_run_start(tiles)), len(batch)]
            ):
                roots[start:stop] = _min_reachable_ids(
                    ids[start:stop], self._links(shingle_sets[start:stop])
                )
            yield pa.record_batch(
                {"doc_id": ids[roots != ids], "root": roots[roots != ids]}
            )

    def _links(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return an adjacency matrix of sets whose exact Jaccard similarity meets the threshold."""
        sizes = np.array(list(map(len, shingle_sets)))
        shingles = np.concatenate(shingle_sets)
        sort_indices = np.argsort(shingles)
        is_first = is_run_start(shingles[sort_indices])
        is_shared = ~(is_first & np.append(is_first[1:], True))
        set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[
            sort_indices[is_shared]
        ]
        columns = np.cumsum(is_first[is_shared]) - 1
        intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
        for start, stop in pairwise(
            [*np.flatnonzero(is_run_start(columns // _CHUNK_SIZE)), len(columns)]
        ):
            incidence = np.zeros(
                (len(shingle_sets), columns[stop - 1] % _CHUNK_SIZE + 1), np.float32
            )
            incidence[set_indices[start:stop], columns[start:stop] % _CHUNK_SIZE] = 1
            intersections += (incidence @ incidence.T).astype(np.int64)
        return 100 * intersections >= self.percent * (
            sizes[:, None] + sizes - intersections
        )


class CirculantSigner:
    """Compute C-MinHash signatures (Li and Li, 2022) using only two permutations.

    The first permutation shuffles a set's slots. Coordinate `k` of the signature is the minimum,
    over those slots, of the second permutation circularly shifted by `k`.
    """

    def __init__(self, num_hashes: int, seed: int, slots: int = _SLOTS):
        rng = np.random.default_rng(seed)
        self.scatter = rng.permutation(slots).astype(np.int32)
        self.circle = rng.permutation(slots).astype(np.int32)
        wrapped = np.resize(self.circle, slots + num_hashes - 1)
        self._shifts = np.lib.stride_tricks.sliding_window_view(wrapped, num_hashes)

    def sign(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a set of shingle hashes."""
        slots = self.scatter.take(
            (shingles % np.uint64(len(self.scatter))).view(np.int64)
        )
        signature = np.full(self._shifts.shape[1], len(self.circle), np.int32)
        for start in range(0, len(slots), _CHUNK_SIZE):
            np.minimum(
                signature,
                self._shifts[slots[start : start + _CHUNK_SIZE]].min(0),
                out=signature,
            )
        return signature


def _min_reachable_ids(ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    while (
        ids != (min_ids := np.where(adjacency, ids, ids[:, None]).min(1).clip(max=ids))
    ).any():
        ids = min_ids
    return ids
