"""Top-k similarity search: find the earlier incidents whose error messages best match each incident's.

Candidates must share a blocking key (``pool``) with the incident: its service or its suspected dependency. A single
pool can contain most incidents, so the search avoids an all-pairs comparison while still returning exact results:

1. Incidents with the same word set share a fingerprint (``wording``), and only distinct word sets are compared.
2. A few recent incidents seed a lower bound (``floor``) on the similarity of each incident's top matches.
3. The search iterates over decreasing similarity thresholds and skips incidents whose lower bound meets a threshold
   already searched. Word sets that meet a threshold share two of their few rarest words, so only those words are
   indexed and probed (prefix and positional filtering: Xiao et al., "Efficient Similarity Joins for Near Duplicate
   Detection", 2008).
4. For each matching word set, only the latest incidents that ended before the query incident can rank in the top k.

The worst case is a large pool of distinct, dissimilar word sets drawn from a few common words. No candidates can be
pruned, so all pairs are compared, with the work distributed across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    bit_xor,
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from logvitals.functions import ordered
from logvitals.functions.joins import with_totals
from logvitals.functions.measures import DEGRADED_ERROR_RATE, is_error
from logvitals.functions.text import ascii_words
from logvitals.operators import incidents
from logvitals.operators.incidents import INCIDENT_KEY
from logvitals.sources.scratch import materialize

# Prevents floating-point error from excluding a candidate whose similarity equals the lower bound.
_EPSILON = 1e-9
_GROUP_KEY = ["pool", "wording"]
_SIMILARITY_THRESHOLDS = (0.7, 0.4, 0.0)
_WORD_SETS_PER_PARTITION = 256


def find_similar_incidents(
    events: DataFrame,
    gold: DataFrame,
    threshold: float = DEGRADED_ERROR_RATE,
    k: int = 3,
) -> DataFrame:
    """Return the top ``k`` earlier incidents for each incident, ranked by Jaccard similarity and then recency."""
    minutes = incidents.build_minute_index(gold, threshold)
    errors = incidents.join_incident_events(events.where(is_error()), minutes)
    intervals = minutes.groupBy(INCIDENT_KEY).agg(
        F.max("minute_bucket").alias("end_minute")
    )
    words = errors.select(
        *INCIDENT_KEY, explode(ascii_words(col("message"))).alias("word")
    )
    return find_top_precedents(
        intervals.join(
            incidents.find_suspected_dependencies(errors), INCIDENT_KEY, "left"
        ),
        words,
        k,
    )


def find_top_precedents(
    incidents_df: DataFrame, words: DataFrame, k: int = 3
) -> DataFrame:
    """The search itself, over incidents with ``end_minute`` and ``suspected_dependency`` and a row per ``word``."""
    words = materialize(words.distinct())
    fingerprint = struct(
        count("*").alias("size"),
        bit_xor(xxhash64("word")).alias("low"),
        bit_xor(xxhash64(lit(1), "word")).alias("high"),
    )
    blocking_keys = array(
        concat(lit("service:"), "service"),
        concat(lit("suspect:"), "suspected_dependency"),
    )
    members = materialize(
        incidents_df.join(
            words.groupBy(INCIDENT_KEY).agg(fingerprint.alias("wording")), INCIDENT_KEY
        ).select(
            *INCIDENT_KEY,
            "end_minute",
            "wording",
            explode(array_compact(blocking_keys)).alias("pool"),
        )
    )
    vocabulary = materialize(
        words.join(members, INCIDENT_KEY).select("wording", "word").distinct()
    )
    word_frequencies = with_totals(
        vocabulary, ["word"], ["wording"], frequency=(F.sum, lit(1))
    )
    words_by_frequency = sort_array(collect_list(struct("frequency", "word"))).alias(
        "words"
    )
    wordings = materialize(word_frequencies.groupBy("wording").agg(words_by_frequency))

    recent_candidates = _join_latest_before(members, members, ["pool"], k)
    exact_matches = _join_latest_before(members, members, _GROUP_KEY, k)
    top_k = materialize(
        _top_k_matches(
            _with_similarity(recent_candidates.unionByName(exact_matches), wordings), k
        )
    )
    for previous_level, level in zip(
        (1.0, *_SIMILARITY_THRESHOLDS), _SIMILARITY_THRESHOLDS
    ):
        lower_bounds = top_k.where(col("match_rank") == k).select(
            *INCIDENT_KEY, col("similarity").alias("floor")
        )
        pending = members.join(lower_bounds, INCIDENT_KEY, "left").where(
            zeroifnull("floor") < previous_level
        )
        queries = pending.withColumn("floor", greatest("floor", lit(level)))
        candidates = materialize(near_wordings(queries, members, wordings, level))
        if not candidates.isEmpty():
            matches = _join_latest_before(
                _select_candidates(queries, _with_similarity(candidates, wordings), k),
                members,
                _GROUP_KEY,
                k,
            )
            top_k = materialize(
                _top_k_matches(matches.unionByName(top_k, allowMissingColumns=True), k)
            )
    return top_k


def near_wordings(
    seekers: DataFrame, members: DataFrame, wordings: DataFrame, level: float
) -> DataFrame:
    """For each pool and word set in ``seekers``, return the other word sets that could meet its minimum ``floor``.

    Index entries for frequent words are salted to avoid skew, so no single task processes all of them.
    """
    size = col("wording.size")
    other_size = col("other_wording.size")
    lower_bound = col("lowest_floor")
    min_overlap = lower_bound * (size + other_size) / (1 + lower_bound)
    salt_buckets = ceil(col("entry.frequency") / _WORD_SETS_PER_PARTITION)

    def explode_prefixes(
        groups: DataFrame, min_similarity: Column | float
    ) -> DataFrame:
        prefix = F.slice(
            "words", 1, (size - ceil(min_similarity * size) + 2).cast("int")
        )
        entries = groups.join(wordings, "wording").select(
            *groups.columns, posexplode(prefix).alias("place", "entry")
        )
        return entries.withColumns(
            {"word": col("entry.word"), "words_left": size - col("place")}
        )

    probe_bounds = [
        (F.min("floor") - _EPSILON).alias("lowest_floor"),
        F.max("start_minute").alias("last_start"),
    ]
    probes = explode_prefixes(
        seekers.groupBy(_GROUP_KEY).agg(*probe_bounds), lower_bound
    )
    index = explode_prefixes(
        members.groupBy(_GROUP_KEY).agg(F.min("end_minute").alias("first_end")),
        level - _EPSILON,
    ).select(
        "pool",
        "word",
        pmod("wording.low", salt_buckets).alias("part"),
        col("wording").alias("other_wording"),
        col("words_left").alias("other_words_left"),
        "first_end",
    )
    return (
        probes.withColumn("part", explode(sequence(lit(0), salt_buckets - 1)))
        .join(index, ["pool", "word", "part"])
        .where(
            (col("first_end") < col("last_start"))
            & (col("wording") != col("other_wording"))
        )
        .where(least("words_left", "other_words_left") + 1 >= min_overlap)
        .groupBy(*_GROUP_KEY, "other_wording", "first_end", "lowest_floor")
        .count()
        .where(col("count") >= least(min_overlap, lit(2)))
        .drop("count", "lowest_floor")
    )


def _select_candidates(
    seekers: DataFrame, scored_pairs: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` word sets per query incident and pool, including ties.

    Each has at least one incident that ended before the query incident started, so ``k`` word sets are enough.
    """
    rank = F.rank().over(
        Window.partitionBy(*INCIDENT_KEY, "pool").orderBy(desc("similarity"))
    )
    return materialize(
        seekers.join(scored_pairs, _GROUP_KEY)
        .where(
            (col("similarity") >= col("floor"))
            & (col("first_end") < col("start_minute"))
        )
        .withColumn("rank", rank)
        .where(col("rank") <= k)
        .select(
            *INCIDENT_KEY, "pool", col("other_wording").alias("wording"), "similarity"
        )
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    match_columns = ["similar_service", "similar_start_minute", "similarity"]
    sort_order = [desc("similarity"), desc("similar_start_minute"), "similar_service"]
    deduplicated = matches.select(*INCIDENT_KEY, *match_columns).distinct()
    ranked = ordered.top_per_key(
        deduplicated, INCIDENT_KEY, sort_order, k, "match_rank"
    )
    return ranked.select(*INCIDENT_KEY, "match_rank", *match_columns)


def _with_similarity(matches: DataFrame, wordings: DataFrame) -> DataFrame:
    """Add the Jaccard ``similarity`` of ``wording`` and ``other_wording``, dropping pairs with no words in common."""
    word_sets = wordings.select("wording", col("words.word").alias("words"))
    overlap = F.size(array_intersect("words", "other_words"))
    similarity = overlap / (col("wording.size") + col("other_wording.size") - overlap)
    pairs = matches.join(word_sets, "wording").join(
        word_sets.toDF("other_wording", "other_words"), "other_wording"
    )
    return pairs.select(*matches.columns, similarity.alias("similarity")).where(
        col("similarity") > 0
    )


def _join_latest_before(
    queries: DataFrame, members: DataFrame, keys: list[str], k: int
) -> DataFrame:
    """As-of join each query on ``keys`` to the ``k`` latest-starting members that ended before its ``start_minute``.

    Member end times and query times are unioned into one timeline per key, with at most ``k + 1`` rows per minute.
    The running top ``k`` is computed as ``k`` running minima, each over the entries the previous one did not retain.
    """
    entry = struct(
        (-unix_seconds("start_minute")).alias("age"),
        col("service").alias("similar_service"),
        col("start_minute").alias("similar_start_minute"),
        col("wording").alias("other_wording"),
    )
    end_times = members.select(
        *keys, col("end_minute").alias("minute"), entry.alias("entry")
    )
    query_times = queries.select(*keys, col("start_minute").alias("minute")).distinct()
    timeline = query_times.unionByName(
        ordered.top_per_key(end_times, [*keys, "minute"], ["entry"], k, "place"),
        allowMissingColumns=True,
    ).withColumn("challenger", col("entry"))
    # Query rows have a null entry and sort before end times in the same minute, which excludes ongoing incidents.
    preceding = (
        Window.partitionBy(keys)
        .orderBy("minute", "entry")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_columns = [f"best_{rank}" for rank in range(k)]
    for column in rank_columns:
        displaced = when(
            isnotnull(column) & isnotnull("challenger"), greatest(column, "challenger")
        )
        timeline = timeline.withColumn(
            column, F.min("challenger").over(preceding)
        ).withColumn("challenger", displaced)
    matches = timeline.where(isnull("entry")).select(
        *keys,
        col("minute").alias("start_minute"),
        inline(array_compact(array(*rank_columns))),
    )
    return queries.join(matches, [*keys, "start_minute"])
