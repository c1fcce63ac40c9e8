"""An n-gram language model with Good-Turing discounting and backoff (Katz, 1987), stored in partitioned tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.llm import arrays
from wattloom.llm.blocks import PAYLOAD_SCHEMA, deliver, map_payloads, pack, unpack
from wattloom.llm.exchange import (
    Columns,
    KeyPartitioner,
    add,
    add_reals,
    reduce_by_key,
    look_up,
    shuffle_entries,
    values_of,
)
from wattloom.llm.ngram_tables import (
    PartitionLayout,
    TokenBlock,
    build_vocabulary,
    encode,
    reserve_batch_writer,
    tokenize,
    split_into_batches,
)
from wattloom.llm.staging import (
    phase,
    reserve_writer,
    compute_partition_count,
    store,
    write_table,
)
from wattloom.operators.frames import stack
from wattloom.sources.locations import Location, PathLike
from wattloom.sources.scratch import scratch_scope

TEXT_BYTES_PER_PARTITION = 8 << 20

# Good-Turing discounting applies to counts up to this threshold. Higher counts are considered reliable and get only
# a small fixed discount, so that every context has some probability mass left for backoff.
_MAX_DISCOUNTED_COUNT = 5
_SLIVER = 0.01


@dataclass(frozen=True)
class KatzParameters:
    """Global model parameters. ``discounts[n - 1][r]`` is subtracted from the count of an n-gram seen ``r`` times."""

    tokens: int
    words: int
    unknown: float
    discounts: list[list[float]]

    @property
    def order(self) -> int:
        return len(self.discounts)

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        return counts - np.take(self.discounts[order - 1], counts, mode="clip")


@dataclass(frozen=True)
class KatzModel:
    """A trained Katz model. Tables are never broadcast or collected: token blocks look up n-grams by partition.

    ``tables[0]`` is the vocabulary. ``tables[n]`` holds n-gram counts and, below the highest order, backoff weights.
    """

    tables: list[DataFrame]
    layout: PartitionLayout
    estimates: KatzParameters

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        min_counts: Sequence[int] = (1, 1, 1),
        layout: PartitionLayout | None = None,
    ) -> KatzModel:
        """Train a model by counting all n-grams in the documents, up to order ``len(min_counts)``.

        By default no n-gram is pruned. An n-gram below its order's minimum count contributes to the discount estimates
        but is scored by backoff. Backoff weights normalise each context's probabilities to exactly 1 over the known
        tokens plus an equal number of out-of-vocabulary words. Those words share the mass freed by unigram
        discounting, so gibberish gets a low probability.

        Text is split on ASCII whitespace, with A-Z lower-cased and one end-of-text token appended. That token is also
        the only context of a first word. Null text is treated as empty, and duplicate rows are counted each time.
        ``layout`` does not affect probabilities, and its default is derived from the corpus size.
        """
        if (
            not min_counts
            or min_counts[0] != 1
            or list(min_counts) != sorted(min_counts)
        ):
            raise ValueError("the minimum counts must start at 1 and never fall")
        spark, order = docs.sparkSession, len(min_counts)
        table_writers = [reserve_writer(spark, "ngrams") for _ in range(order + 1)]
        with scratch_scope():
            # The highest order has no backoff weights, so its counts are written directly as the final table.
            count_writers = {
                n: reserve_writer(spark, "counts") for n in range(1, order)
            } | {order: table_writers[order]}
            with scratch_scope():
                with phase(spark, "tokens") as write_tokens:
                    corpus = tokenize(docs)
                    layout = layout or PartitionLayout(
                        compute_partition_count(
                            spark, corpus.size, TEXT_BYTES_PER_PARTITION
                        )
                    )
                    vocabulary = table_writers[0](
                        build_vocabulary(layout, corpus.frame)
                    )
                    tokens = write_tokens(encode(layout, vocabulary, corpus.frame))
                counts = {
                    n: count_writers[n](
                        _count_ngrams(layout, vocabulary, tokens, n, min_count)
                    )
                    for n, min_count in reversed(list(enumerate(min_counts, 1)))
                }
            estimates = _estimate_parameters(counts)
            tables = [vocabulary]
            for n in range(1, order):
                with scratch_scope():
                    tables.append(
                        table_writers[n](
                            _with_backoff_weights(layout, estimates, counts, n)
                        )
                    )
        return cls([*tables, counts[order].select("key", "payload")], layout, estimates)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``score`` (log10 probability) and ``perplexity`` for each row.

        ``base_score`` is a baseline from a unigram model with add-0.5 smoothing. Null or empty text is scored as one
        end-of-text token. Scores depend only on the text, so duplicate rows score the same, and ids and other columns
        are unconstrained. Long texts are not truncated, and empty input gives empty output. A model trained on no rows
        gives every text a score of 0.
        """
        spark = docs.sparkSession
        layout = self.layout
        estimates = self.estimates
        order = self.estimates.order
        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )

        # Materialise lookup responses to free the requests and the shuffled table before the blocks are shuffled.
        def match_batch(tokens: DataFrame) -> DataFrame:
            answers = look_up(
                layout.grams(order),
                self.tables[order],
                1,
                tokens,
                partial(_get_ngram_lookup_keys, order),
            )
            return deliver(
                tokens,
                store(answers, "answers"),
                partial(_match_block, layout, order),
                PAYLOAD_SCHEMA,
            )

        def score_batch(matched: DataFrame) -> DataFrame:
            if order == 1:
                return map_payloads(
                    matched,
                    partial(_score_block, layout, estimates, answers=None),
                    schema,
                )
            answers = {}
            for n in range(1, order):
                responses = look_up(
                    _make_context_partitioner(layout, n),
                    self.tables[n],
                    2,
                    matched,
                    partial(_build_lookup_request, n),
                    _build_lookup_response,
                )
                answers[n] = store(responses, "answers") if n > 1 else responses
            return deliver(
                matched,
                _union_ngram_orders(answers),
                partial(_score_block, layout, estimates),
                schema,
            )

        # Each intermediate dataset is deleted as soon as the next one is written.
        with phase(spark, "scores") as write_scores:
            write_matches = reserve_batch_writer(spark, "matches")
            with scratch_scope():
                write_tokens = reserve_batch_writer(spark, "tokens")
                with scratch_scope():
                    batches = write_tokens(
                        partial(encode, layout, self.tables[0]),
                        split_into_batches(tokenize(docs)),
                    )
                batches = write_matches(match_batch, batches)
            scored = stack(reserve_batch_writer(spark, "scores")(score_batch, batches))
            return write_scores(
                scored.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
            )

    def save(self, path: PathLike) -> None:
        """Save the model to a new directory. Metadata is published last, so a partial write cannot be loaded."""
        model_dir = Location(self.tables[0].sparkSession, path)
        for n, table in enumerate(self.tables):
            write_table(model_dir / f"table{n}", table)
        (model_dir / "model.json").publish_json(
            {"layout": asdict(self.layout), "estimates": asdict(self.estimates)}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: PathLike) -> KatzModel:
        """Load a saved model from a directory."""
        model_dir = Location(spark, path)
        metadata = (model_dir / "model.json").read_json()
        estimates = KatzParameters(**metadata["estimates"])
        tables = [
            spark.read.schema(PAYLOAD_SCHEMA).parquet(str(model_dir / f"table{n}"))
            for n in range(estimates.order + 1)
        ]
        return cls(tables, PartitionLayout(**metadata["layout"]), estimates)


def good_turing_discounts(spectrum: Sequence[int]) -> list[float]:
    """Return the discounts for counts 0, 1, 2, ..., where ``spectrum[r]`` is the number of n-grams seen ``r`` times.

    The last discount applies to all higher counts. A discount falls back to 0.5 when the spectrum is too irregular for
    Katz's ratio to lie between 0 and 1.
    """
    cutoff_ratio = (
        (_MAX_DISCOUNTED_COUNT + 1) * spectrum[_MAX_DISCOUNTED_COUNT + 1] / spectrum[1]
        if spectrum[1]
        else 1
    )
    discounts = [0.0]
    for count in range(1, _MAX_DISCOUNTED_COUNT + 1):
        ratio = 0
        if spectrum[count] and cutoff_ratio < 1:
            ratio = (
                (count + 1) * spectrum[count + 1] / (count * spectrum[count])
                - cutoff_ratio
            ) / (1 - cutoff_ratio)
        discounts.append(count * (1 - ratio) if 0 < ratio < 1 else 0.5)
    return [*discounts, _SLIVER]


def _get_ngram_lookup_keys(n: int, _: int, payload: bytes) -> Columns:
    """Return a token block's lookup keys for the table of order ``n``."""
    block = TokenBlock.unpack(payload)
    return block.ngrams(n) if n > 1 else [block.words]


def _union_ngram_orders(dfs_by_order: dict[int, DataFrame]) -> DataFrame:
    return stack(df.withColumn("n", F.lit(n)) for n, df in dfs_by_order.items())


def _filter_by_ngram_order(messages: pa.Table, n: int) -> pa.Table:
    return messages.filter(messages["n"].to_numpy() == n)


def _count_ngrams(
    layout: PartitionLayout,
    vocabulary: DataFrame,
    tokens: DataFrame,
    n: int,
    min_count: int,
) -> DataFrame:
    """Count the n-grams of order ``n``. Each partition's ``total`` and ``spectrum`` are computed before pruning."""

    def emit_counts(key: int, payload: bytes) -> Columns:
        if n == 1:
            return unpack(payload)[1:]
        ngrams = _get_ngram_lookup_keys(n, key, payload)
        return [*ngrams, np.minimum(ngrams[0], 1)]

    def finalize_partition(partition: int, entries: Columns) -> dict:
        counts = entries[-1]
        spectrum = np.bincount(
            np.minimum(counts, _MAX_DISCOUNTED_COUNT + 2),
            minlength=_MAX_DISCOUNTED_COUNT + 3,
        )
        frequent_indices = np.flatnonzero(counts >= min_count)
        payload = pack([column.take(frequent_indices) for column in entries])
        return {
            "key": [partition],
            "payload": [payload],
            "total": [counts.sum()],
            "spectrum": [spectrum],
        }

    schema = f"{PAYLOAD_SCHEMA}, total long, spectrum array<long>"
    return reduce_by_key(
        layout.grams(n),
        tokens if n > 1 else vocabulary,
        emit_counts,
        [add],
        finalize_partition,
        schema,
    )


def _estimate_parameters(counts: dict[int, DataFrame]) -> KatzParameters:
    sums = np.zeros((len(counts), _MAX_DISCOUNTED_COUNT + 4), np.int64)
    spectrum = [
        F.sum(F.col("spectrum")[count]) for count in range(_MAX_DISCOUNTED_COUNT + 3)
    ]
    for n, *order_sums in (
        _union_ngram_orders(counts)
        .groupBy("n")
        .agg(F.sum("total"), *spectrum)
        .collect()
    ):
        sums[n - 1] = order_sums
    token_count, *unigram_spectrum = sums[0].tolist()
    discounts = [good_turing_discounts(order_sums[1:]) for order_sums in sums.tolist()]
    total_discount = float(
        np.take(discounts[0], range(len(unigram_spectrum)), mode="clip")
        @ unigram_spectrum
    )
    vocab_size = sum(unigram_spectrum)
    return KatzParameters(
        token_count,
        vocab_size,
        total_discount / token_count / vocab_size if token_count else 1.0,
        discounts,
    )


def _with_backoff_weights(
    layout: PartitionLayout,
    estimates: KatzParameters,
    counts: dict[int, DataFrame],
    n: int,
) -> DataFrame:
    """Add each n-gram's log10 backoff weight.

    The weight is the probability mass left by the n-gram's observed continuations, divided by the mass that they leave
    at the next lower order.
    """

    def sum_discounted_counts(
        partition: int, payload: bytes, answers: pa.Table
    ) -> dict:
        """Sum discounted counts per context. The sums repeat often, so they compress far better than probabilities."""
        *ngrams, ngram_counts = unpack(payload)
        lower_order_mass = estimates.discounted(
            n, partitioner.read(answers, ngrams[1:], 1)[0]
        )
        run_starts = arrays.find_runs(*ngrams[:-1])[0]
        sums = [
            np.add.reduceat(mass, run_starts)
            for mass in (estimates.discounted(n + 1, ngram_counts), lower_order_mass)
        ]
        return {
            "key": [partition],
            "payload": [
                pack([*(words.take(run_starts) for words in ngrams[:-1]), *sums])
            ],
        }

    def compute_weights(partition: int, payload: bytes, messages: pa.Table) -> dict:
        (*ngrams, ngram_counts), (*contexts, seen_mass, lower_order_mass) = unpack(
            payload
        ), partitioner.merge(_filter_by_ngram_order(messages, n), reducers)
        indices = arrays.find_rows(ngrams, contexts)
        weights = np.zeros(len(ngram_counts))
        totals = estimates.tokens
        if n > 1:
            totals = (
                layout.grams(n - 1)
                .read(_filter_by_ngram_order(messages, n - 1), ngrams[1:], 1)[0]
                .take(indices)
            )
        remaining_mass = (
            ngram_counts[indices] - seen_mass.view(np.float64)
        ) / ngram_counts[indices]
        weights[indices] = np.log10(
            remaining_mass / (1 - lower_order_mass.view(np.float64) / totals)
        )
        return {"key": [partition], "payload": [pack([*ngrams, ngram_counts, weights])]}

    def look_up_suffix_counts(m: int) -> DataFrame:
        """Look up the count of each m-gram's suffix (all but its first word)."""
        return look_up(
            layout.grams(m - 1),
            counts[m - 1],
            1,
            counts[m],
            lambda _, payload: unpack(payload)[1:m],
        )

    partitioner = layout.grams(n)
    reducers = [add_reals] * 2
    partial_sums = store(
        deliver(
            counts[n + 1],
            look_up_suffix_counts(n + 1),
            sum_discounted_counts,
            PAYLOAD_SCHEMA,
        ),
        "masses",
    )
    messages = {
        n: shuffle_entries(
            partitioner, partial_sums, lambda _, payload: unpack(payload), reducers
        )
    }
    if n > 1:
        messages[n - 1] = look_up_suffix_counts(n)
    return deliver(
        counts[n], _union_ngram_orders(messages), compute_weights, PAYLOAD_SCHEMA
    )


def _match_block(
    layout: PartitionLayout, order: int, key: int, payload: bytes, answers: pa.Table
) -> dict:
    block = TokenBlock.unpack(payload)
    (counts,) = layout.grams(order).read(
        answers, _get_ngram_lookup_keys(order, key, payload), 1
    )
    return {
        "key": [key],
        "payload": [
            block._replace(matches=_align_to_tokens(block, order, counts)).pack()
        ],
    }


def _align_to_tokens(block: TokenBlock, n: int, values: np.ndarray) -> np.ndarray:
    return values if n > 1 else values.take(block.tokens)


def _make_context_partitioner(layout: PartitionLayout, n: int) -> KeyPartitioner:
    """Return an n-gram partitioner that ignores the trailing flag column added by :func:`_flagged`."""
    partitioner = layout.grams(n)
    return replace(
        partitioner,
        width=n + 1,
        locate=lambda keys, count: partitioner.locate(keys[:-1], count),
    )


def _flagged(block: TokenBlock, n: int) -> Columns:
    """Return a block's n-grams, flagging those that may need a backoff weight because the next token has no match."""
    needs_backoff = np.roll(block.matches == 0, -1).astype(np.int64)
    if n > 1:
        return [*block.ngrams(n), needs_backoff]
    return [
        block.words,
        (np.bincount(block.tokens, needs_backoff, len(block.words)) > 0).astype(
            np.int64
        ),
    ]


def _build_lookup_request(n: int, _: int, payload: bytes) -> Columns:
    return _flagged(TokenBlock.unpack(payload), n)


def _build_lookup_response(listed: Columns, wanted: Columns) -> Columns:
    """Return all requested counts, but weights only for flagged n-grams, as weights take several times the space."""
    counts, weights = values_of(listed, wanted[:-1])
    return [counts, weights * wanted[-1]]


def _score_block(
    layout: PartitionLayout,
    estimates: KatzParameters,
    _: int,
    payload: bytes,
    answers: pa.Table | None,
) -> dict:
    block = TokenBlock.unpack(payload)
    # For each order, the count and backoff weight of the n-gram ending at each token.
    stats_by_order = {estimates.order: [block.matches]}
    for n in range(1, estimates.order):
        values = _make_context_partitioner(layout, n).read(
            _filter_by_ngram_order(answers, n), _flagged(block, n), 2
        )
        stats_by_order[n] = [_align_to_tokens(block, n, column) for column in values]

    def compute_log_probs(n: int, positions: np.ndarray) -> np.ndarray:
        """Return log10 probabilities of the tokens at ``positions``, each given the preceding ``n - 1`` tokens."""
        counts = stats_by_order[n][0].take(positions)
        log_probs = np.empty(len(positions))
        seen = np.flatnonzero(counts)
        unseen = np.flatnonzero(counts == 0)
        if n == 1:
            log_probs[unseen], totals = np.log10(estimates.unknown), estimates.tokens
        else:
            (context_counts, weights), backoff_positions = stats_by_order[
                n - 1
            ], positions.take(unseen)
            log_probs[unseen] = compute_log_probs(
                n - 1, backoff_positions
            ) + weights.view(np.float64).take(backoff_positions - 1)
            totals = context_counts.take(positions.take(seen) - 1)
        log_probs[seen] = np.log10(estimates.discounted(n, counts.take(seen)) / totals)
        return log_probs

    base_score = np.log10(
        (stats_by_order[1][0] + 0.5) / (estimates.tokens + 0.5 * (estimates.words + 1))
    )
    score = compute_log_probs(estimates.order, np.arange(len(block.tokens)))
    per_token = {
        "n_known": stats_by_order[1][0] > 0,
        "base_score": base_score,
        "score": score,
    }
    per_doc = {
        name: np.add.reduceat(values, block.starts())
        for name, values in per_token.items()
    }
    return {"doc_id": block.doc_ids, "n_tokens": block.sizes} | per_doc
