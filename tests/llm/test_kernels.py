"""Test executor-side kernels against pure Python reference implementations."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from wattloom.llm import arrays
from wattloom.llm.blocks import pack, unpack
from wattloom.llm.exact_dedup import golomb_decode, golomb_encode
from wattloom.llm.ngram_tables import PartitionLayout, locate_grams
from wattloom.llm.phrase_dedup import locate_phrases
from wattloom.llm.suffix_dedup import build_suffix_and_lcp_arrays
from wattloom.llm.tokens import LETTERS_AND_DIGITS, WordTokens
from wattloom.llm.toxicity import find_maximal_segments


@given(st.lists(st.text("aB é_\t\x00", max_size=40), min_size=1, max_size=6))
def test_tokens_match_regex_and_hash_by_content(texts):
    tokens = WordTokens(
        pa.array(["skipped", *texts])[1:], LETTERS_AND_DIGITS, lower=True
    )
    expected = [
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())
        for text in texts
    ]
    strings = tokens.strings().to_pylist()
    codes = tokens.codes().tolist()
    assert [
        strings[start:stop] for start, stop in zip(tokens.bounds, tokens.bounds[1:])
    ] == expected
    assert len(set(zip(strings, codes))) == len(set(strings)) == len(set(codes))


def test_long_token_hashes_depend_on_every_byte_and_its_position():
    texts = [
        "a" * 40,
        *["a" * i + "b" + "a" * (39 - i) for i in range(40)],
        "a",
        "a\x00",
        "a\x00\x00",
    ]
    assert len(set(WordTokens(pa.array(texts)).codes())) == len(texts)


def test_winnowing_covers_all_windows_with_consistent_fingerprints():
    codes = np.random.default_rng(0).integers(0, 2, 80_000)
    bounds = np.array([0, 5, 5, 40_000, 40_012, 80_000])
    fingerprints, starts, window_counts = arrays.winnow(codes, bounds, 5, 12)
    positions = arrays.concat_ranges(starts, window_counts)
    assert positions.tolist() == arrays.window_starts(bounds, 12).tolist()
    seen = {
        (codes[i : i + 12].tobytes(), fp)
        for i, fp in zip(positions, np.repeat(fingerprints, window_counts))
    }
    assert len(seen) == len(dict(seen))
    assert len(starts) < len(positions) / 3


@given(
    st.lists(st.tuples(*[st.sampled_from([0, 1, 2**31, 2**63 - 1])] * 3), min_size=1)
)
def test_row_keys_preserve_sort_order(rows):
    keys = arrays.encode_row_keys(np.array(rows).T)
    assert [rows[i] for i in np.argsort(keys)] == sorted(rows) and len(
        set(keys)
    ) == len(set(rows))


@given(st.lists(st.tuples(st.integers(0, 300), st.integers(-(2**63), 2**63 - 1))))
def test_packing_round_trips(rows):
    columns = np.array(rows, np.int64).reshape(-1, 2).T
    assert np.array_equal(unpack(pack(columns)), columns)


@given(st.lists(st.integers(0, 2**60) | st.integers(0, 5), min_size=1).map(sorted))
def test_golomb_codes_round_trip(values):
    assert golomb_decode(golomb_encode(np.array(values))).tolist() == values


def test_golomb_encoded_size_is_near_entropy_bound():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 << 10, 10_000))
    assert 8 * len(golomb_encode(values)) / len(values) < 11.7


@given(
    st.lists(st.text("ab", max_size=30), min_size=1, max_size=6),
    st.integers(1, 40),
    st.sampled_from([1, 500]),
)
def test_merged_transforms_produce_correct_suffix_and_lcp_arrays(texts, depth, spacing):
    joined = "".join(text + "\0" for text in texts)
    suffixes, lcp = build_suffix_and_lcp_arrays(
        np.array([*map(ord, joined)]) * spacing, depth, transform_symbols=10
    )
    prefixes = [joined[start : joined.index("\0", start)][:depth] for start in suffixes]
    assert sorted(suffixes) == list(range(len(joined))) and prefixes == sorted(prefixes)
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip(["", *prefixes], prefixes)
    ]


@given(st.lists(st.text("abc", max_size=25), min_size=1, max_size=6), st.integers(1, 4))
def test_locate_phrases_finds_every_repeated_window(texts, width):
    tokens = WordTokens(pa.array([" ".join(text) for text in texts]))
    phrase_ids = locate_phrases(tokens, width)[
        arrays.window_starts(tokens.bounds, width)
    ].tolist()
    windows = [
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    ]
    assert [phrase_id >= 0 for phrase_id in phrase_ids] == [
        windows.count(window) > 1 for window in windows
    ]
    matches = {pair for pair in zip(windows, phrase_ids) if pair[1] >= 0}
    assert (
        len(matches)
        == len(dict(matches))
        == len({phrase_id for _, phrase_id in matches})
    )


def _find_segments_recursively(scores, low, high):
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(low, high)
        for b in range(a + 1, high + 1)
    ]
    max_score, _, start, stop = max(spans, default=(0, 0, 0, 0))
    if max_score <= 0:
        return []
    before = _find_segments_recursively(scores, low, start)
    after = _find_segments_recursively(scores, stop, high)
    return [*before, (start, stop, max_score), *after]


@given(st.lists(st.integers(-6, 5), max_size=25))
def test_linear_scan_finds_all_maximal_segments(scores):
    steps = [
        (i, sum(scores[:i]), sum(scores[: i + 1]))
        for i, score in enumerate(scores)
        if score > 0
    ]
    assert find_maximal_segments(steps) == _find_segments_recursively(
        scores, 0, len(scores)
    )


def test_ngrams_of_frequent_word_are_balanced_across_partitions():
    layout = PartitionLayout(50)
    frequent_word_id = layout.word_ids(7, np.array([3, 10**9, 5]))[1]
    partition_sizes = Counter(
        locate_grams([np.full(50_000, frequent_word_id), np.arange(50_000)], 50)
    )
    assert len(partition_sizes) == 50 and max(partition_sizes.values()) < 1200
