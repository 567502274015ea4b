"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), trained and applied with sharded joins.

Interpolation gives ``P(w | context) = discounted(context, w) + backoff(context) * P(w | shorter context)``. In log
space this is the lower-order log-probability, plus ``log backoff(context)``, plus a term that is 0 for unseen n-grams.
A text's log-probability is therefore a sum of one *weight* per n-gram, and scoring is a join of its n-grams to the
weights. Only the vocabulary, whose size is configurable, is ever broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exp,
    lit,
    log,
    octet_length,
    pmod,
    rint,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from logvitals.llm import arrays, tasks
from logvitals.llm.rows import document_keys
from logvitals.llm.tokens import to_vocabulary_ids, tokenize
from logvitals.sources.scratch import scope, materialize, materialize_result

# Special token ids, below the word ids: text boundaries, out-of-vocabulary classes and the repeated-word marker.
START, END, LOWER, TITLE, UPPER, NUMBER, OTHER, STUTTER = range(1, 9)

_MAX_WORD_BYTES = 64
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Weights are integer multiples of this unit (in nats), so their sums do not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-20
_WEIGHTS_PER_SHARD = 1_000_000
_FEWEST_SHARDS, _MOST_SHARDS = 16, 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Encodes texts as n-grams, each packed into one integer with its last token in the lowest ``bits`` bits."""

    words: pa.Array
    order: int

    @property
    def last_id(self) -> int:
        return STUTTER + len(self.words)

    @property
    def bits(self) -> int:
        return self.last_id.bit_length()

    def mask(self, length: int) -> int:
        """Return the bitmask that selects the last ``length`` tokens of an n-gram."""
        return (1 << self.bits * length) - 1

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids as a ragged array. Any word maps to ``STUTTER`` from its third consecutive occurrence."""
        tokens = tokenize(texts)
        shape_checks = [
            pc.utf8_is_lower,
            pc.utf8_is_title,
            pc.utf8_is_upper,
            pc.utf8_is_digit,
        ]
        classes = np.select(
            [np.array(check(tokens.forms)) for check in shape_checks],
            [LOWER, TITLE, UPPER, NUMBER],
            OTHER,
        )
        vocab_ids = to_vocabulary_ids(tokens.forms, self.words)
        ids = np.where(vocab_ids > 0, vocab_ids + STUTTER, classes)[tokens.form_of]
        is_repeat = np.concatenate(
            [[False], tokens.form_of[1:] == tokens.form_of[:-1], [False]]
        )
        is_repeat[tokens.offsets] = False
        stutter_indices = np.flatnonzero(is_repeat[1:] & is_repeat[:-1]) + 1
        ids[stutter_indices[classes[tokens.form_of[stutter_indices]] != OTHER]] = (
            STUTTER
        )
        return ids, tokens.offsets

    def ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's n-grams as a ragged array: an all-``START`` n-gram, one per token, and one for ``END``."""
        ids, offsets = self.ids(texts)
        gram_offsets = offsets + 2 * np.arange(len(offsets))
        sequence = np.insert(
            ids, np.repeat(offsets, 2)[1:-1], np.tile([START, END], len(texts))
        )
        grams = sequence.copy()
        for lag in range(1, self.order):
            sequence = np.roll(sequence, 1)
            sequence[gram_offsets[:-1]] = START
            grams |= sequence << lag * self.bits
        return grams, gram_offsets


@dataclass(frozen=True)
class Model:
    """A trained model. ``weights`` holds materialized, additive ``(gram, weight)`` rows; gram 0 applies to all tokens."""

    vocabulary: Vocabulary
    weights: DataFrame


def train(
    documents: DataFrame,
    order: int = 3,
    vocabulary_size: int = 65_000,
    min_count: int = 2,
) -> Model:
    """Train a model on the ``text`` column, which is scanned twice. Null texts are treated as empty.

    The vocabulary consists of the most frequent tokens seen at least twice. Highest-order n-grams seen fewer than
    ``min_count`` times are pruned, and all their probability mass goes to the next lower order.
    """
    if order < 2 or order * (STUTTER + vocabulary_size).bit_length() > 63:
        raise ValueError(
            "order must be 2 or more, and that many token ids must fit into 63 bits"
        )
    spark = documents.sparkSession
    tasks.prepare_session(spark)
    texts = documents.select(tasks.sanitise_text().alias("text"))
    vocabulary = Vocabulary(most_frequent_tokens(texts, vocabulary_size), order)
    return Model(
        vocabulary,
        materialize_result(
            spark,
            lambda: _estimate_weights(
                _count_ngrams(texts, vocabulary), vocabulary, min_count
            ),
        ),
    )


def compute_perplexities(
    documents: DataFrame, model: Model, passes: int = 4, task_ngrams: int = 3_000_000
) -> DataFrame:
    """Return one ``(doc_id, text_hash, n_tokens, perplexity)`` row per distinct :func:`rows.document_keys` value.

    The end of a text is predicted like a token, so null and empty texts also have a perplexity. An out-of-vocabulary
    token gets the probability of its class divided by the number of vocabulary ids. ``STUTTER`` tokens incur this
    penalty twice, since one makes the next likely and a run of repeated words would otherwise score like prose.

    N-grams and weights are co-partitioned into shards by their last two tokens, so scoring a token takes one lookup
    per order. A skewed shard with more than ``task_ngrams`` n-grams is split across several tasks. Documents are scored
    in up to ``passes`` equal parts, reducing scratch space proportionally. Neither setting affects the results.
    """
    spark = documents.sparkSession
    tasks.prepare_session(spark)
    keys = [key.alias(name) for name, key in document_keys().items()]
    texts = documents.select(*keys, tasks.sanitise_text().alias("text"))
    texts = texts.withColumn("lot", shiftrightunsigned(xxhash64(*document_keys()), 1))
    num_shards = min(
        max(_FEWEST_SHARDS, math.ceil(model.weights.count() / _WEIGHTS_PER_SHARD)),
        _MOST_SHARDS,
    )
    loads = _shard_loads(texts, model.vocabulary, num_shards)
    passes = min(passes, int(loads.sum()) // (4 * task_ngrams) + 1)
    replicas = loads // (passes * task_ngrams) + 1
    scorer = spark.sparkContext.broadcast(
        _Scorer(model.vocabulary, _token_weights(model), replicas)
    )

    def score_documents() -> DataFrame:
        higher_order_weights = model.weights.where(
            col("gram") > model.vocabulary.mask(1)
        )
        weight_tables = higher_order_weights.mapInArrow(
            lambda batches: scorer.value.tables(batches),
            "task bigint, grams binary, weights binary",
        )
        pass_results = []
        for pass_index in range(passes):
            requests = texts.where(
                pmod(F.hash("lot"), passes) == pass_index
            ).mapInArrow(
                lambda batches: scorer.value.requests(batches),
                "task bigint, grams binary, doc_id array<bigint>, text_hash array<bigint>, lengths array<bigint>",
            )
            cogrouped = requests.groupBy("task").cogroup(weight_tables.groupBy("task"))
            partial_sums = cogrouped.applyInArrow(
                lambda task_requests, table: scorer.value.answer(task_requests, table),
                "doc_id bigint, text_hash bigint, weight bigint, ngrams bigint, copies bigint",
            )
            num_predictions = F.sum("ngrams") - F.sum("copies")
            n_tokens = (
                (num_predictions / F.sum("copies") - 1).cast("bigint").alias("n_tokens")
            )
            perplexity = exp(
                -F.sum("weight") * _FIXED_POINT_UNIT / num_predictions
            ).alias("perplexity")
            pass_results.append(
                materialize(
                    partial_sums.groupBy(*document_keys()).agg(n_tokens, perplexity)
                )
            )
        return reduce(DataFrame.union, pass_results)

    return materialize_result(spark, score_documents)


def most_frequent_tokens(texts: DataFrame, size: int) -> pa.Array:
    """Return the ``size`` most frequent tokens seen at least twice in ``text``, breaking ties lexicographically.

    A plain top-k would collect ``size`` tokens from every task. To avoid this, the cutoff count is first derived from
    a histogram of all counts, and only tokens at or above it are collected.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            tokens = tokenize(batch["text"])
            yield pa.record_batch(
                {"word": tokens.forms, "count": np.bincount(tokens.form_of)}
            )

    tasks.prepare_session(texts.sparkSession)
    counts = texts.mapInArrow(count_tokens, "word string, count bigint").where(
        octet_length("word") <= _MAX_WORD_BYTES
    )
    with scope(texts.sparkSession):
        totals = materialize(
            counts.groupBy("word")
            .agg(F.sum("count").alias("times"))
            .where(col("times") > 1)
        )
        histogram = (
            totals.groupBy("times").count().orderBy(desc("times")).limit(size).collect()
        )
        cumulative_counts = accumulate(row["count"] for row in histogram)
        cutoff = next(
            (
                row.times
                for row, rank in zip(histogram, cumulative_counts)
                if rank >= size
            ),
            0,
        )
        ranked = totals.where(col("times") >= cutoff).orderBy(desc("times"), "word")
        return pa.array([row.word for row in ranked.limit(size).collect()], pa.string())


def discounts(count_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams seen 1 to 4 times."""
    if not all(count_of_counts.get(count) for count in (1, 2, 3, 4)):
        return _FALLBACK_DISCOUNTS
    ratio = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
    estimates = tuple(
        count
        - (count + 1) * ratio * count_of_counts[count + 1] / count_of_counts[count]
        for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class _Scorer:
    """Builds both sides of the scoring join and runs it. The join key ``task`` is a shard id salted by replica."""

    vocabulary: Vocabulary
    token_weights: np.ndarray
    replicas: np.ndarray

    def tables(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, weights = batch["gram"].to_numpy(), batch["weight"].to_numpy()
            shard_ids = _shard_of(grams, self.vocabulary, len(self.replicas))
            order = np.argsort(shard_ids, kind="stable")
            shard_offsets = arrays.run_offsets(shard_ids[order])
            distinct_shards = shard_ids[order[shard_offsets[:-1]]]
            replica_offsets = arrays.lengths_to_offsets(self.replicas[distinct_shards])
            source_rows = arrays.row_indices(replica_offsets)
            task_ids = distinct_shards[source_rows] + (
                np.arange(len(source_rows)) - replica_offsets[source_rows]
            ) * len(self.replicas)
            blobs = [
                arrays.ragged_to_binary(values[order], shard_offsets).take(source_rows)
                for values in (grams, weights)
            ]
            yield pa.record_batch([task_ids, *blobs], ["task", "grams", "weights"])

    def requests(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            grams, offsets = self.vocabulary.ngrams(batch["text"])
            doc_indices = arrays.row_indices(offsets)
            shard_ids = _shard_of(grams, self.vocabulary, len(self.replicas))
            task_ids = shard_ids + batch["lot"].to_numpy()[doc_indices] % self.replicas[
                shard_ids
            ] * len(self.replicas)
            order = np.argsort(
                task_ids.astype(np.min_scalar_type(task_ids.max())), kind="stable"
            )
            task_ids, doc_indices = task_ids[order], doc_indices[order]
            task_offsets, group_offsets = arrays.run_offsets(
                task_ids
            ), arrays.run_offsets(task_ids * len(batch) + doc_indices)
            group_columns = {
                name: batch[name].take(doc_indices[group_offsets[:-1]])
                for name in ("doc_id", "text_hash")
            }
            group_columns["lengths"] = np.diff(group_offsets)
            list_offsets = np.searchsorted(group_offsets, task_offsets)
            list_columns = {
                name: arrays.ragged_to_lists(values, list_offsets)
                for name, values in group_columns.items()
            }
            yield pa.record_batch(
                {
                    "task": task_ids[task_offsets[:-1]],
                    "grams": arrays.ragged_to_binary(grams[order], task_offsets),
                    **list_columns,
                }
            )

    def answer(self, task_requests: pa.Table, table: pa.Table) -> pa.Table:
        known_grams, inverse = np.unique(
            arrays.binary_to_ragged(table["grams"], np.int64)[0], return_inverse=True
        )
        weights = np.bincount(
            inverse, arrays.binary_to_ragged(table["weights"], np.int32)[0]
        ).astype(np.int64)
        results = []
        for chunk in arrays.iter_slices(task_requests["grams"]):
            grams, _ = arrays.binary_to_ragged(task_requests["grams"][chunk], np.int64)
            lengths, _ = arrays.lists_to_ragged(task_requests["lengths"][chunk])
            last_tokens = grams & self.vocabulary.mask(1)
            log_probs = self.token_weights[last_tokens]
            for length in range(2, self.vocabulary.order + 1):
                log_probs += arrays.look_up(
                    known_grams, weights, grams & self.vocabulary.mask(length)
                )
            offsets = arrays.lengths_to_offsets(lengths)
            columns = {
                name: pc.list_flatten(task_requests[name][chunk])
                for name in ("doc_id", "text_hash")
            }
            columns |= {
                "weight": arrays.row_sums(log_probs, offsets),
                "ngrams": lengths,
            }
            results.append(
                pa.table(
                    columns | {"copies": arrays.row_sums(last_tokens == START, offsets)}
                )
            )
        return pa.concat_tables(results) if results else pa.table({})


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk] for batch in batches for chunk in arrays.iter_slices(batch["text"])
    )


def _shard_of(grams: np.ndarray, vocabulary: Vocabulary, num_shards: int) -> np.ndarray:
    return (arrays.mix64(grams & vocabulary.mask(2)) >> np.uint64(32)).view(
        np.int64
    ) * num_shards >> 32


def _shard_loads(
    texts: DataFrame, vocabulary: Vocabulary, num_shards: int
) -> np.ndarray:
    """Count the n-grams in ``texts`` that hash to each shard."""

    def count_per_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loads = np.zeros(num_shards, np.int64)
        for batch in _slice_batches(batches):
            loads += np.bincount(
                _shard_of(vocabulary.ngrams(batch["text"])[0], vocabulary, num_shards),
                minlength=num_shards,
            )
        yield pa.record_batch(
            {"shard": np.flatnonzero(loads), "load": loads[loads > 0]}
        )

    totals = (
        texts.select("text")
        .mapInArrow(count_per_shard, "shard bigint, load bigint")
        .groupBy("shard")
        .sum("load")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), num_shards).astype(
        np.int64
    )


def _token_weights(model: Model) -> np.ndarray:
    """Return each token's context-independent weight, indexed by token id."""
    size = model.vocabulary.last_id
    unigrams = model.weights.where(col("gram") <= model.vocabulary.mask(1)).toArrow()
    weights = np.bincount(
        unigrams["gram"].to_numpy(), unigrams["weight"].to_numpy(), size + 1
    ).astype(np.int64)
    uniform_weight = round(-math.log(size - 1) / _FIXED_POINT_UNIT)
    weights[END:] += weights[0] + uniform_weight
    weights[LOWER:STUTTER] += uniform_weight
    weights[STUTTER] += 2 * uniform_weight
    return weights


def _count_ngrams(texts: DataFrame, vocabulary: Vocabulary) -> dict[int, DataFrame]:
    """Return ``(gram, count)`` tables by order: raw counts for the highest order, continuation counts for the rest."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            grams, offsets = vocabulary.ngrams(batch["text"])
            distinct_grams, occurrences = np.unique(
                np.delete(grams, offsets[:-1]), return_counts=True
            )
            yield pa.record_batch({"gram": distinct_grams, "count": occurrences})

    partial_counts = texts.mapInArrow(count_per_batch, "gram bigint, count bigint")
    counts = {
        vocabulary.order: materialize(
            partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
        )
    }
    for length in range(vocabulary.order - 1, 0, -1):
        suffix = col("gram").bitwiseAND(vocabulary.mask(length)).alias("gram")
        counts[length] = materialize(counts[length + 1].groupBy(suffix).count())
    return counts


def _estimate_weights(
    counts: Mapping[int, DataFrame], vocabulary: Vocabulary, min_count: int
) -> DataFrame:
    """Estimate the weights from the lowest order up, since each order is interpolated with the one below."""
    count, backoff = col("count"), col("backoff")
    low_counts = [
        table.where(count <= 4).select(lit(length).alias("length"), count)
        for length, table in counts.items()
    ]
    count_of_counts = (
        reduce(DataFrame.union, low_counts)
        .groupBy("length", "count")
        .agg(F.count("*"))
        .collect()
    )

    def to_log_weight(factor: Column) -> Column:
        return rint(log(factor) / _FIXED_POINT_UNIT).cast("int").alias("weight")

    weights, lower_order = [], None
    for length in range(1, vocabulary.order + 1):
        d1, d2, d3_plus = discounts(
            {
                freq: num_grams
                for order, freq, num_grams in count_of_counts
                if order == length
            }
        )
        meets_min_count = count >= (min_count if length == vocabulary.order else 1)
        discount = (
            when(~meets_min_count, count)
            .when(count == 1, d1)
            .when(count == 2, d2)
            .otherwise(d3_plus)
        )
        grams = counts[length].withColumn(
            "context", shiftright("gram", vocabulary.bits)
        )
        contexts = materialize(
            grams.groupBy("context")
            .agg(
                F.sum(count).alias("total"),
                (F.sum(discount) / F.sum(count)).alias("backoff"),
            )
            .where(backoff < 1)
        )
        retained_grams = grams.where(meets_min_count).join(contexts, "context")
        if lower_order is None:
            retained_grams = retained_grams.withColumn(
                "lower", lit(1 / (vocabulary.last_id - 1))
            )
        else:
            retained_grams = retained_grams.join(
                lower_order,
                col("gram").bitwiseAND(vocabulary.mask(length - 1)) == col("ending"),
            )
        backoff_term = backoff * col("lower")
        probability = (count - discount) / col("total") + backoff_term
        estimates = retained_grams.select(
            "gram",
            to_log_weight(probability / backoff_term),
            probability.cast("float").alias("probability"),
        )
        if length < vocabulary.order:
            estimates = materialize(estimates)
            lower_order = estimates.select("gram", "probability").toDF(
                "ending", "lower"
            )
        weights += [
            estimates.select("gram", "weight"),
            contexts.select("context", to_log_weight(backoff)),
        ]
    return reduce(DataFrame.union, weights)
