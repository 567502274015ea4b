"""Quality classifier that compares perplexity under a model of trusted text against per-language quantiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    isnotnull,
    lit,
    log,
    pmod,
    try_divide,
    when,
)

from logvitals.functions.joins import null_safe_join, salted_join
from logvitals.llm import kneser_ney
from logvitals.llm.rows import nest_columns, document_keys, unnest_columns
from logvitals.sources.scratch import materialize, materialize_result

# Quantiles are computed from a log-perplexity histogram of all documents, with a bin width of 0.001.
_BINS_PER_NAT = 1000
# Roughly the cost of one out-of-vocabulary word. Without it, a single rare word would get a short text rejected.
_TOLERANCE_NATS = 15
_MAX_BROADCAST_IDS = 2_000_000


def classify(
    documents: DataFrame,
    trusted: DataFrame,
    quantile: float = 0.99,
    margin: float = 1.5,
    min_trusted: int = 50,
    order: int = 3,
) -> DataFrame:
    """Classify each ``(doc_id, text, lang)`` row by perplexity.

    Returns ``(doc_id, text_hash, lang, n_tokens, perplexity, tier, cutoff, kept)``.

    ``trusted`` lists the ``doc_id`` of high-quality documents. Their texts are split by hash: half train a Kneser-Ney
    model and half are held out for calibration. A document is ``kept`` if its perplexity is at most ``cutoff``:
    ``margin`` times the held-out ``quantile`` for its language, with a tolerance for one rare word. ``tier`` is its
    tercile (``head``, ``middle`` or ``tail``) among all documents in its language; ties get the better tier.

    A language with fewer than ``min_trusted`` held-out texts falls back to the quantile pooled over all languages, or
    its own median if higher, so languages unseen in training are not dropped entirely. With no held-out texts at all,
    the cutoff is null and everything is kept. A null language forms its own group, null text is treated as empty, and
    long texts are not truncated. Rows with null or duplicate ids are each scored on their own text. Other columns are
    ignored, and empty input returns an empty result.
    """

    def build_result() -> DataFrame:
        trusted_ids = materialize(
            trusted.select("doc_id", lit(True).alias("is_trusted")).distinct()
        )
        if trusted_ids.count() <= _MAX_BROADCAST_IDS:
            trusted_ids = broadcast(trusted_ids)
        keyed = documents.select(
            *[key.alias(name) for name, key in document_keys().items()], "lang", "text"
        )
        is_held_out = pmod("text_hash", 2) == 1
        training = materialize(
            keyed.where(~is_held_out)
            .join(trusted_ids, "doc_id", "left_semi")
            .select("text")
            .distinct()
        )
        scores = kneser_ney.compute_perplexities(
            documents, kneser_ney.train(training, order)
        )
        scored = materialize(
            null_safe_join(
                keyed.drop("text").join(trusted_ids, "doc_id", "left"),
                scores,
                list(document_keys()),
            )
            .withColumn(
                "is_yardstick",
                isnotnull("is_trusted") & is_held_out & (col("n_tokens") > 0),
            )
            .withColumn("bin", ceil(log("perplexity") * _BINS_PER_NAT))
        )
        cutoff_bins = materialize(_compute_cutoffs(scored, quantile, min_trusted))
        cutoff = margin * exp(
            col("limit") / _BINS_PER_NAT + _TOLERANCE_NATS / (col("n_tokens") + 1)
        )
        tier = when(col("bin") <= col("head"), "head").when(
            col("bin") <= col("middle"), "middle"
        )
        return salted_join(scored, cutoff_bins, ["lang"], list(document_keys())).select(
            *document_keys(),
            "lang",
            "n_tokens",
            "perplexity",
            tier.otherwise("tail").alias("tier"),
            cutoff.alias("cutoff"),
            coalesce(col("perplexity") <= cutoff, lit(True)).alias("kept"),
        )

    return materialize_result(documents.sparkSession, build_result)


def drop_rejected(documents: DataFrame, classifications: DataFrame) -> DataFrame:
    """Drop the documents rejected in ``classifications``, the output of :func:`classify`, preserving all columns."""
    join_keys = document_keys() | {"lang": col("lang")}
    rejected = classifications.where(~col("kept")).select(*join_keys).hint("merge")
    return unnest_columns(
        null_safe_join(
            nest_columns(documents, **join_keys), rejected, list(join_keys), "left_anti"
        )
    )


def _compute_cutoffs(scored: DataFrame, quantile: float, min_trusted: int) -> DataFrame:
    """Return each language's upper bins for the ``head`` and ``middle`` tiers and for the quality ``limit``."""
    counts = [count("*").alias("all"), count_if("is_yardstick").alias("good")]
    histogram = materialize(scored.groupBy("lang", "bin").agg(*counts))

    def quantile_bin(probability: float, cdf_column: str) -> Column:
        return F.min(when(col(cdf_column) >= probability, col("bin")))

    def with_cdf(bins: DataFrame) -> DataFrame:
        by_lang = Window.partitionBy("lang")
        return bins.withColumns(
            {
                f"{name}_share": try_divide(
                    F.sum(name).over(by_lang.orderBy("bin")), F.sum(name).over(by_lang)
                )
                for name in ("all", "good")
            }
        )

    totals = [F.sum(name).alias(name) for name in ("all", "good")]
    pooled_histogram = histogram.groupBy(lit("").alias("lang"), "bin").agg(*totals)
    pooled_limit = (
        with_cdf(pooled_histogram).agg(quantile_bin(quantile, "good_share")).first()[0]
    )
    fallback_limit = (
        None
        if pooled_limit is None
        else greatest(lit(pooled_limit), quantile_bin(1 / 2, "all_share"))
    )
    limit = when(
        F.sum("good") >= min_trusted, quantile_bin(quantile, "good_share")
    ).otherwise(fallback_limit)
    tier_bounds = [
        quantile_bin(1 / 3, "all_share").alias("head"),
        quantile_bin(2 / 3, "all_share").alias("middle"),
    ]
    return with_cdf(histogram).groupBy("lang").agg(*tier_bounds, limit.alias("limit"))
