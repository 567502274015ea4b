"""Build word-shingle sets and select each set's rarest shingles for prefix filtering in similarity joins."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from logvitals.llm import arrays, tasks

_SHARD_BYTES = 4 << 20
_ROW_BYTES = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_HASH_BITS = np.uint64(32)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles; a shorter text is one shingle.

    Texts are ASCII-lowercased and split on ASCII whitespace.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = split.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary())
    indices = words.indices.to_numpy()
    is_word = (pc.binary_length(vocabulary).to_numpy() > 0)[indices]
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(False)),
        np.uint64,
        len(vocabulary),
    )
    word_counts = arrays.row_sums(is_word, split.offsets.to_numpy())
    offsets = arrays.lengths_to_offsets(word_counts)

    padded, _ = arrays.pad_rows(word_hashes[indices[is_word]], offsets, width)
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for step in range(width):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += padded[step : step + len(window_hashes)]
    starts = offsets[:-1] + np.arange(1, len(offsets)) * width
    ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_hashes = (
        np.sort(window_hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [hashes[arrays.run_offsets(hashes)[:-1]] for hashes in sorted_hashes]


def with_prefixes(documents: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return ``(doc_id, n_shingles, shingles, prefix, digest)`` for each distinct id and each row with a null id.

    With shingles sorted by ascending document frequency, two sets that meet the similarity ``threshold`` must overlap
    in their first ``n - ceil(threshold * n) + 1`` shingles. ``prefix`` lists those that also occur in another document.
    A document with an empty prefix has no matches, so its ``shingles`` are left empty and its ``digest`` is null.
    Documents with the same digest are similar to each other, and equally similar to any other document.

    Frequencies are counted over the whole corpus. Each shard shuffles packed partial counts to hash buckets, which sum
    them and return the totals. This avoids skew: even a shingle in every document adds only one entry per shard.
    """
    spark = documents.sparkSession
    tasks.prepare_session(spark)
    texts = documents.select(
        col("doc_id").cast("bigint"), tasks.sanitise_text().alias("text")
    )
    total_bytes = (
        documents.agg(F.sum(zeroifnull(octet_length("text")) + _ROW_BYTES)).first()[0]
        or 0
    )
    num_shards = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / _SHARD_BYTES)
    )

    def to_count_keys(shingles: np.ndarray) -> np.ndarray:
        """Combine a bucket id with 32 hash bits. Collisions only inflate frequencies, so no similar pair is missed."""
        return (
            (shingles >> _HALF_HASH_BITS) % np.uint64(num_shards) << _HALF_HASH_BITS
        ) | shingles.astype(np.uint32)

    def count_shingles(shard: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            to_count_keys(np.concatenate(_shingle_shard(shard, width)[1])),
            return_counts=True,
        )
        bucket_offsets = arrays.run_offsets(keys >> _HALF_HASH_BITS)
        return pa.table(
            {
                "bucket": (keys[bucket_offsets[:-1]] >> _HALF_HASH_BITS).astype(
                    np.int64
                ),
                "asker": pa.repeat(shard["shard"][0], len(bucket_offsets) - 1),
                "keys": arrays.ragged_to_binary(keys.astype(np.uint32), bucket_offsets),
                "counts": arrays.ragged_to_binary(
                    np.minimum(counts, 0xFFFF).astype(np.uint16), bucket_offsets
                ),
            }
        )

    def select_prefixes(shard: pa.Table, totals: pa.Table) -> pa.Table:
        ids, sets = _shingle_shard(shard, width)
        totals = totals.sort_by("bucket")
        keys, bucket_offsets = arrays.binary_to_ragged(totals["keys"], np.uint32)
        keys = (
            np.repeat(
                totals["bucket"].to_numpy().astype(np.uint64) << _HALF_HASH_BITS,
                np.diff(bucket_offsets),
            )
            | keys
        )
        counts, _ = arrays.binary_to_ragged(totals["counts"], np.float32)
        sizes = [len(shingles) for shingles in sets]
        doc_freqs = np.split(
            arrays.look_up(keys, counts, to_count_keys(np.concatenate(sets)), 1),
            np.cumsum(sizes)[:-1],
        )
        prefixes = [
            _shared_prefix(shingles, freqs, threshold)
            for shingles, freqs in zip(sets, doc_freqs)
        ]
        candidate_sets = [
            shingles if len(prefix) else prefix
            for shingles, prefix in zip(sets, prefixes)
        ]
        return pa.table(
            {
                "doc_id": ids,
                "n_shingles": pa.array(sizes, pa.int64()),
                "shingles": pa.array(
                    [shingles.tobytes() for shingles in candidate_sets], pa.binary()
                ),
                "prefix": pa.array(
                    [prefix.view(np.int64) for prefix in prefixes], pa.list_(pa.int64())
                ),
                "digest": pa.array(
                    [
                        _digest(*pair, threshold)
                        for pair in zip(candidate_sets, doc_freqs)
                    ],
                    pa.binary(),
                ),
            }
        )

    shard_id = pmod(xxhash64(coalesce("doc_id", xxhash64("text"))), num_shards)
    shards = texts.withColumn("shard", shard_id).repartition("shard")
    counts_schema = "bucket bigint, asker bigint, keys binary, counts binary"
    global_counts = (
        shards.groupBy("shard")
        .applyInArrow(count_shingles, counts_schema)
        .groupBy("bucket")
        .applyInArrow(_shared_shingle_counts, counts_schema)
    )
    cogrouped = shards.groupBy("shard").cogroup(global_counts.groupBy("asker"))
    output_schema = "doc_id bigint, n_shingles bigint, shingles binary, prefix array<bigint>, digest binary"
    return cogrouped.applyInArrow(select_prefixes, output_schema)


def _shingle_shard(shard: pa.Table, width: int) -> tuple[pa.Array, list[np.ndarray]]:
    """Return a shard's document ids and shingle sets. For duplicate ids, keep the lexicographically greatest text."""
    ordered = shard.sort_by([("doc_id", "ascending"), ("text", "descending")])
    ids = arrays.combine_chunks(ordered["doc_id"])
    is_first = pa.concat_arrays(
        [pa.array([True]), pc.not_equal(ids[1:], ids[:-1]).fill_null(True)]
    )
    texts = arrays.combine_chunks(ordered["text"].filter(is_first))
    return ids.filter(is_first), [
        shingles
        for batch in arrays.iter_slices(texts)
        for shingles in shingle_sets(texts[batch], width)
    ]


def _shared_shingle_counts(bucket: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and return, per shard, the totals for shingles found in multiple documents."""
    keys, offsets = arrays.binary_to_ragged(bucket["keys"], np.uint32)
    counts, _ = arrays.binary_to_ragged(bucket["counts"], np.uint16)
    _, key_indices = np.unique(keys, return_inverse=True)
    totals = np.bincount(key_indices, counts).astype(np.float32)[key_indices]
    is_shared = totals > 1
    shared_offsets = arrays.lengths_to_offsets(is_shared)[offsets]
    columns = {
        "keys": arrays.ragged_to_binary(keys[is_shared], shared_offsets),
        "counts": arrays.ragged_to_binary(totals[is_shared], shared_offsets),
    }
    return pa.table(
        {"bucket": bucket["bucket"], "asker": bucket["asker"], **columns}
    ).filter(np.diff(shared_offsets) > 0)


def _shared_prefix(
    shingles: np.ndarray, doc_freqs: np.ndarray, threshold: Fraction
) -> np.ndarray:
    length = (
        len(shingles)
        * (threshold.denominator - threshold.numerator)
        // threshold.denominator
        + 1
    )
    num_singletons = np.count_nonzero(doc_freqs == 1)
    return (
        shingles[:0]
        if num_singletons >= length
        else shingles[np.argsort(doc_freqs, kind="stable")[num_singletons:length]]
    )


def _digest(
    shingles: np.ndarray, doc_freqs: np.ndarray, threshold: Fraction
) -> bytes | None:
    """Hash a shingle set so that equivalent documents, such as copies of a page with different dates, share a digest.

    Shingles unique to the document contribute only their count, provided such copies would still meet ``threshold``.
    """
    if not len(shingles):
        return None
    shared = shingles[doc_freqs > 1]
    meets_threshold = (
        Fraction(len(shared), 2 * len(shingles) - len(shared)) >= threshold
    )
    return xxhash.xxh3_128_digest(
        shared if meets_threshold else shingles, seed=len(shingles)
    )
