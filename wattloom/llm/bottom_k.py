"""Shingle sets, bottom-k sketches and similarity search over the sets within one task."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from wattloom.llm import arrays
from wattloom.llm.tokens import WordTokens


@dataclass(frozen=True)
class Similarity:
    """Matches sets of ``shingle``-word shingles whose Jaccard similarity is at least ``percent``.

    A sketch is a set's ``k`` smallest values under one hash function. The sketch filter's false negative probability
    is at most ``miss`` for a pair exactly at the threshold, and far lower for more similar pairs.
    """

    shingle: int = 5
    percent: int = 75
    k: int = 128
    miss: float = 1e-9

    def __post_init__(self):
        if self.shingle < 1 or not 0 < self.percent <= 100 or self.matches < 1:
            raise ValueError(
                "the sketch is too small for this threshold, or the threshold or shingle is not positive"
            )

    @cached_property
    def matches(self) -> int:
        """Minimum number of a union's ``k`` smallest hashes that both sets must contain to pass the filter."""
        p, k = self.percent / 100, self.k
        binomial_cdf = accumulate(
            math.comb(k, hits) * p**hits * (1 - p) ** (k - hits)
            for hits in range(k + 1)
        )
        return sum(probability <= self.miss for probability in binomial_cdf)

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum intersection size that sets of these sizes need to reach the threshold."""
        return -(-sizes * self.percent // 100)

    def needed(self, sketch_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of hashes that sketches of these sizes must share with a candidate."""
        return np.minimum(self.least_overlap(sketch_sizes), self.matches)

    def sets(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes and their offsets.

        A text with at least one word but fewer than ``shingle`` yields a single padded shingle.
        """
        words = WordTokens(texts, lower=True)
        word_counts = np.diff(words.bounds)
        padding = np.where(
            word_counts > 0, np.maximum(self.shingle - word_counts, 0), 0
        )
        codes = np.insert(words.codes(), np.repeat(words.bounds[1:], padding), 0)
        starts = arrays.window_starts(
            arrays.lengths_to_offsets(word_counts + padding), self.shingle
        )
        hashes = arrays.mix64(arrays.hash_ngrams(codes, self.shingle)[starts])
        offsets = arrays.lengths_to_offsets(
            np.maximum(word_counts + padding - self.shingle + 1, 0)
        )
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        distinct_indices = np.flatnonzero(
            arrays.run_start_mask(arrays.offsets_to_segment_ids(offsets), hashes)
        )
        return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def links(
        self,
        hashes: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        num_probes: int,
    ) -> Iterator[tuple]:
        """Yield enough edges to connect the first ``num_probes`` sets to all their matches, at most one per set.

        Sets with the same component label are already connected. An inverted index of the sketch values generates
        candidates, the union-sketch estimate filters them, and exact Jaccard similarity on the full sets verifies them.
        """
        ids = arrays.distinct(hashes)[1]
        sizes, labels = np.diff(offsets), labels.copy()
        doc_freqs = np.bincount(ids)
        max_overlap = np.add.reduceat(doc_freqs[ids] > 1, offsets[:-1])
        sketch_sizes = np.minimum(sizes, self.k)
        sketches = ids[arrays.concat_ranges(offsets[:-1], sketch_sizes)]
        postings = np.repeat(np.arange(len(sizes)), sketch_sizes)[np.argsort(sketches)]
        posting_lengths = np.bincount(sketches)
        posting_offsets = arrays.lengths_to_offsets(posting_lengths)

        for i in range(num_probes):
            size_sums = sizes + sizes[i]
            eligible = (labels != labels[i]) & self._similar(
                np.minimum(max_overlap, max_overlap[i]), size_sums
            )
            eligible[:i] = False
            if not eligible.any():
                continue
            probe = ids[offsets[i] : offsets[i + 1]]
            hits = postings[
                arrays.concat_ranges(
                    posting_offsets[probe[: self.k]], posting_lengths[probe[: self.k]]
                )
            ]
            cands = np.flatnonzero(
                eligible
                & (
                    np.bincount(hits, minlength=len(sizes))
                    >= self.needed(sketch_sizes[i])
                )
            )
            cands = cands[
                self._pass_estimate(
                    probe[: self.k], ids, offsets[cands], sketch_sizes[cands]
                )
            ]
            in_probe = np.zeros(len(doc_freqs), bool)
            in_probe[probe] = True
            overlap = _sum_by_segment(
                in_probe[ids[arrays.concat_ranges(offsets[cands], sizes[cands])]],
                sizes[cands],
            )
            matched = cands[self._similar(overlap, size_sums[cands])]
            yield from ((i, j) for j in matched[arrays.distinct(labels[matched])[0]])
            labels[np.isin(labels, labels[matched])] = labels[i]

    def _similar(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * (size_sums - overlap)

    def _pass_estimate(
        self, probe: np.ndarray, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of candidate sketches that share enough of their union's bottom-k values with ``probe``."""
        cand_values = ids[arrays.concat_ranges(starts, sizes)]
        probe_ranks = np.searchsorted(probe, cand_values)
        in_both = probe.take(probe_ranks, mode="clip") == cand_values
        cum_unmatched = arrays.lengths_to_offsets(~in_both)
        rank = (
            probe_ranks
            + cum_unmatched[:-1]
            - np.repeat(cum_unmatched[arrays.lengths_to_offsets(sizes)[:-1]], sizes)
        )
        union_sizes = np.minimum(len(probe) + _sum_by_segment(~in_both, sizes), self.k)
        return _sum_by_segment(in_both & (rank < self.k), sizes) >= self.needed(
            union_sizes
        )


def _sum_by_segment(flags: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.diff(arrays.lengths_to_offsets(flags)[arrays.lengths_to_offsets(lengths)])
