"""Deduplicate passages across documents using sharded Aho-Corasick automata."""

from __future__ import annotations

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from wattloom.llm import arrays
from wattloom.llm.repeats import SHARD_BYTES, RepeatSearch, remove_repeats
from wattloom.llm.tokens import WordTokens

_SEPARATOR = 0


def remove_repeated_phrases(
    docs: DataFrame, min_words: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that also occurs in a document with a smaller id.

    Each shard verifies its recurring phrases and compiles them into an automaton. All documents are streamed, with each
    span routed to the only automaton that could match it (see :mod:`~wattloom.llm.repeats`), so cost does not scale
    with the shard count. The automata match actual words, so a hash collision cannot cause a removal.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` half-open word ranges, and the remaining words as
    single-spaced ``text``, for every row. Words are split on ASCII whitespace, and null text has no words. Null ids
    sort last. Rows with the same id, including duplicate rows, are not deduplicated against each other. Long texts are
    not truncated, other columns are ignored, and empty input produces empty output.
    """
    search = RepeatSearch(
        WordTokens,
        min_words,
        max(1, min_words * 2 // 5),
        locate_phrases,
        False,
        shard_bytes,
    )
    return remove_repeats(docs, search).selectExpr(
        "doc_id",
        "n_units AS n_words",
        "n_removed",
        "removed",
        "CAST(kept AS STRING) AS text",
    )


def find_recurring_phrases(
    word_ids: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset of one occurrence of each recurring phrase, and the phrase's window count.

    A phrase is a maximal run of recurring windows that always occur together. Every occurrence of a recurring window
    therefore belongs to exactly one phrase occurrence, and a long passage needs one pattern instead of hundreds.
    """
    window_ids, counts = _count_windows(word_ids, bounds, width)
    pair_counts = _count_windows(word_ids, bounds, width + 1)[1]
    is_phrase_end = (pair_counts != counts) | (pair_counts != np.roll(counts, -1))
    starts, num_windows = arrays.find_runs(np.cumsum(np.roll(is_phrase_end, 1)))
    starts, num_windows = starts[counts[starts] > 1], num_windows[counts[starts] > 1]
    distinct_idx = arrays.distinct(window_ids[starts])[0]
    return starts[distinct_idx], num_windows[distinct_idx]


def locate_phrases(words: WordTokens, width: int) -> np.ndarray:
    """Assign the window at each position an id based on its phrase and offset within it, or -1 if it is in none."""
    word_ids = words.strings().dictionary_encode().indices.to_numpy() + 1
    window_ids = np.full(len(word_ids), -1)
    starts, num_windows = find_recurring_phrases(word_ids, words.bounds, width)
    if not len(starts):
        return window_ids
    lengths = num_windows + width - 1
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for phrase_id, (start, length) in enumerate(zip(starts, lengths)):
        automaton.add_word(tuple(word_ids[start : start + length].tolist()), phrase_id)
    automaton.make_automaton()

    stream = np.insert(word_ids, words.bounds[1:], _SEPARATOR)
    match_ends, phrase_ids = np.array(list(automaton.iter(tuple(stream.tolist())))).T
    match_starts = np.cumsum(stream != _SEPARATOR)[match_ends] - lengths[phrase_ids]
    base_ids = arrays.lengths_to_offsets(num_windows)[phrase_ids]
    window_ids[arrays.concat_ranges(match_starts, num_windows[phrase_ids])] = (
        arrays.concat_ranges(base_ids, num_windows[phrase_ids])
    )
    return window_ids


def _count_windows(
    word_ids: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the id and frequency of the window at each position, or 0 where no window starts."""
    starts = arrays.window_starts(bounds, width)
    inverse = arrays.distinct(arrays.hash_ngrams(word_ids, width)[starts])[1]
    window_ids, counts = np.zeros((2, len(word_ids)), np.int64)
    window_ids[starts], counts[starts] = inverse, np.bincount(inverse)[inverse]
    return window_ids, counts
