"""Encode texts as word ids and define how their n-gram tables are partitioned.

A table has one row per partition: the partition id as ``key``, and its sorted n-grams and their values as a packed
``payload``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wattloom.llm import arrays
from wattloom.llm.blocks import (
    PAYLOAD_SCHEMA,
    BlockStore,
    deliver,
    pack,
    pack_table,
    unpack,
    unpack_table,
)
from wattloom.llm.corpus import select_keyed_docs
from wattloom.llm.exchange import (
    FAN_OUT,
    Columns,
    KeyPartitioner,
    add,
    reduce_by_key,
    look_up,
)
from wattloom.llm.staging import reserve_writer
from wattloom.llm.tokens import WordTokens
from wattloom.sources.scratch import scratch_scope

TOKEN_BLOCK_BYTES = 6 << 20

_END_TOKEN_HASH = 0
# Each batch reshuffles the tables, so more batches reduce disk usage at the cost of runtime.
_NUM_BATCHES = 2


class TokenBlock(NamedTuple):
    """A block of tokenized texts. ``sizes`` counts each text's tokens, including the end token; tokens index ``words``.

    ``words`` holds hashes before the vocabulary lookup and ids after it; out-of-vocabulary words get id 0.
    During scoring, ``matches`` holds the model's count of the longest n-gram ending at each token.
    """

    doc_ids: pa.Array
    sizes: np.ndarray
    tokens: np.ndarray
    words: np.ndarray
    matches: np.ndarray = np.empty(0, np.int64)

    @classmethod
    def of(cls, rows: pa.Table) -> TokenBlock:
        words = WordTokens(rows["text"], lower=True)
        hashes = np.insert(
            arrays.top_bits(arrays.mix64(words.codes())),
            words.bounds[1:],
            _END_TOKEN_HASH,
        )
        encoded = pa.array(hashes).dictionary_encode()
        tokens = encoded.indices.to_numpy().astype(np.int64)
        return cls(
            rows["doc_id"].combine_chunks(),
            np.diff(words.bounds) + 1,
            tokens,
            encoded.dictionary.to_numpy(),
        )

    @classmethod
    def unpack(cls, payload: bytes) -> TokenBlock:
        doc_ids, *packed_columns = (
            column[0] for column in unpack_table(payload).columns
        )
        return cls(
            doc_ids.values, *(unpack(column.as_py())[0] for column in packed_columns)
        )

    def pack(self) -> bytes:
        doc_ids = pa.ListArray.from_arrays([0, len(self.doc_ids)], self.doc_ids)
        return pack_table(
            pa.table(
                [doc_ids, *([pack([column])] for column in self[1:])], self._fields
            )
        )

    def starts(self) -> np.ndarray:
        """Return the offset of each text's first token."""
        return arrays.lengths_to_offsets(self.sizes)[:-1]

    def ngrams(self, n: int) -> Columns:
        """Return the n-gram ending at each token.

        An end token precedes every text. N-grams that extend back past it have their first id set to 0.
        """
        ids = self.words.take(self.tokens)
        num_incomplete = np.minimum(self.sizes, max(n - 2, 0))
        grams = [np.roll(ids, lag) for lag in reversed(range(n))]
        grams[0][arrays.concat_ranges(self.starts(), num_incomplete)] = 0
        return grams


def tokenize(docs: DataFrame) -> BlockStore:
    """Tokenize documents and store them as :class:`TokenBlock` rows with hashed words."""
    return BlockStore.of(
        select_keyed_docs(docs).drop("doc"),
        TOKEN_BLOCK_BYTES,
        lambda rows: TokenBlock.of(rows).pack(),
    )


def split_into_batches(corpus: BlockStore) -> list[DataFrame]:
    """Split blocks into batches. Processing them sequentially keeps only one batch's lookups on disk at a time."""
    num_batches = min(_NUM_BATCHES, 1 + corpus.size // TOKEN_BLOCK_BYTES)
    return [
        corpus.frame.where(f"pmod(xxhash64(key), {num_batches}) = {batch_id}")
        for batch_id in range(num_batches)
    ]


def reserve_batch_writer(
    spark: SparkSession, label: str
) -> Callable[..., list[DataFrame]]:
    """Return a function that transforms batches sequentially and stores the results until the current phase ends."""
    writers = [reserve_writer(spark, label) for _ in range(_NUM_BATCHES)]

    def write_batches(
        transform: Callable[[DataFrame], DataFrame], batches: Sequence[DataFrame]
    ) -> list[DataFrame]:
        results = []
        for write, batch in zip(writers, batches):
            with scratch_scope():
                results.append(write(transform(batch)))
        return results

    return write_batches


def locate_grams(grams: Columns, partitions: int) -> np.ndarray:
    """Return the partition id of each n-gram.

    N-grams with the same first word are co-located, which compresses well. Frequent first words are salted to avoid
    skew: each partition's most frequent word spreads its n-grams over all partitions, the next over half, and so on.
    """
    ranks = grams[0] // partitions
    partition_ids = grams[0] - ranks * partitions
    if len(grams) > 1:
        salt_range = partitions >> np.clip(ranks - 1, 0, 62)
        partition_ids += (
            arrays.top_bits(arrays.hash_rows(grams[1:]), 31) * salt_range >> 31
        )
        partition_ids -= partitions * (partition_ids >= partitions)
    return partition_ids


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning shared by a model's vocabulary and all of its n-gram tables."""

    partitions: int
    fan_out: int = FAN_OUT

    @property
    def words(self) -> KeyPartitioner:
        return KeyPartitioner(self.partitions, fan_out=self.fan_out)

    def grams(self, n: int) -> KeyPartitioner:
        return KeyPartitioner(self.partitions, n, locate_grams, self.fan_out)

    def word_ids(self, partition_id: int, counts: np.ndarray) -> np.ndarray:
        """Assign positive ids to a vocabulary partition's words. Frequent words get smaller, more compact ids."""
        ids = np.empty_like(counts)
        ids[np.argsort(-counts, kind="stable")] = (
            np.arange(1, len(counts) + 1) * self.partitions + partition_id
        )
        return ids


def build_vocabulary(layout: PartitionLayout, blocks: DataFrame) -> DataFrame:
    """Build a table of all word hashes in the tokenized blocks, with each word's id and count."""

    def count_words(_: int, payload: bytes) -> Columns:
        block = TokenBlock.unpack(payload)
        return [block.words, np.bincount(block.tokens)]

    def assign_ids(partition_id: int, entries: Columns) -> dict:
        hashes, counts = entries
        return {
            "key": [partition_id],
            "payload": [pack([hashes, layout.word_ids(partition_id, counts), counts])],
        }

    return reduce_by_key(
        layout.words, blocks, count_words, [add], assign_ids, PAYLOAD_SCHEMA
    )


def encode(
    layout: PartitionLayout, vocabulary: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Replace the word hashes in each block with vocabulary ids."""

    def encode_block(key: int, payload: bytes, lookup_results: pa.Table) -> dict:
        block = TokenBlock.unpack(payload)
        (ids,) = layout.words.read(lookup_results, [block.words], 1)
        return {"key": [key], "payload": [block._replace(words=ids).pack()]}

    lookup_results = look_up(
        layout.words,
        vocabulary,
        1,
        blocks,
        lambda _, payload: [TokenBlock.unpack(payload).words],
    )
    return deliver(blocks, lookup_results, encode_block, PAYLOAD_SCHEMA)
