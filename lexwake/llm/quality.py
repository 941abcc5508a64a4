"""Filter out documents with high perplexity under a language model trained on trusted text."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexwake.llm.documents import (
    ROW_KEY,
    null_safe_join,
    row_key,
    unwrap_rows,
    text_or_empty,
    wrap_rows,
)
from lexwake.llm.kneser_ney import LanguageModel
from lexwake.llm.perplexity import compute_perplexities
from lexwake.llm.steps import store, store_and_aggregate
from lexwake.scaling.joins import broadcast_if_small

KEEP_QUANTILE = 0.9
# For symmetric scores, median + 4 * (Q3 - median) equals Tukey's upper fence for outliers.
OUTLIER_SPREAD_MULTIPLIER = 4.0
BINS_PER_NAT = 1000
# Hold out one in N trusted texts to calibrate the thresholds, and train the model on the rest.
HELD_OUT_MODULUS = 5
# With fewer texts, under five lie between the median and Q3, too few to estimate that spread.
MIN_TEXTS_FOR_SPREAD = 20
# The median-to-Q3 spread of a normal distribution, in standard deviations.
NORMAL_QUARTILE_Z = 0.6745


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents marked good, and never bad or toxic, in ``labels (doc_id, quality, toxic)``."""
    is_trusted = (F.min("quality") == 1) & ~F.max("toxic").eqNullSafe(1)
    trusted_ids = (
        labels.groupBy("doc_id")
        .agg(is_trusted.alias("is_trusted"))
        .filter("is_trusted")
    )
    return docs.join(
        broadcast_if_small(trusted_ids.select("doc_id")), "doc_id", "left_semi"
    )


def split_trusted(
    trusted: DataFrame, modulus: int = HELD_OUT_MODULUS
) -> tuple[DataFrame, DataFrame]:
    """Split into training and held-out sets by text hash, keeping duplicates in the same set."""
    is_held_out = F.xxhash64(text_or_empty()) % modulus == 0
    return trusted.filter(~is_held_out), trusted.filter(is_held_out)


def _histogram_quantile(quantile: float) -> Column:
    """Return the maximum of the bin where a sorted ``histogram`` reaches ``quantile * n_all``."""

    def accumulate(acc: Column, entry: Column) -> Column:
        updated = F.struct(
            (acc["n"] + entry["n"]).alias("n"), entry["top"].alias("top")
        )
        return F.when(acc["n"] / F.col("n_all") < quantile, updated).otherwise(acc)

    initial = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("top"))
    return F.aggregate("histogram", initial, accumulate)["top"]


def _compute_thresholds(
    scores: DataFrame, keep_quantile: float, fence_steps: float
) -> DataFrame:
    """Compute ``(lang, threshold)`` from a histogram of all scores with bins 0.1% wide.

    A histogram has a few thousand bins regardless of the number of documents in the language.
    """
    histogram = F.sort_array(F.collect_list(F.struct("top", "n")))
    n_texts = F.col("n_all")
    lang_spread = F.col("step")
    is_small_sample = n_texts < MIN_TEXTS_FOR_SPREAD
    stddev = F.stddev(F.log("top")).alias("deviation")
    estimated_spread = F.when(is_small_sample, NORMAL_QUARTILE_Z * F.col("deviation"))
    lang_stats, mean_spread = store_and_aggregate(
        scores.filter(F.col("perplexity").isNotNull())
        .groupBy("lang", F.floor(F.log("perplexity") * BINS_PER_NAT))
        .agg(F.count("*").alias("n"), F.max("perplexity").alias("top"))
        .groupBy("lang")
        .agg(F.sum("n").alias("n_all"), histogram.alias("histogram"), stddev)
        .withColumn(
            "step",
            F.greatest(
                F.log(_histogram_quantile(0.75) / _histogram_quantile(0.5)),
                estimated_spread,
            ),
        ),
        F.sum(n_texts * lang_spread) / F.sum(n_texts),
    )
    spread = F.greatest(lang_spread, F.when(is_small_sample, F.lit(mean_spread)))
    upper_fence = _histogram_quantile(0.5) * F.exp(spread * fence_steps)
    return lang_stats.select(
        "lang",
        F.greatest(_histogram_quantile(keep_quantile), upper_fence).alias("threshold"),
    )


def score_quality(
    docs: DataFrame,
    model: LanguageModel,
    held_out: DataFrame,
    keep_quantile: float = KEEP_QUANTILE,
    fence_steps: float = OUTLIER_SPREAD_MULTIPLIER,
) -> DataFrame:
    """Score each row's perplexity against the threshold for its language.

    Returns the ``ROW_KEY``, ``lang``, ``n_words``, ``perplexity``, ``threshold`` and ``kept``.

    ``held_out`` holds trusted documents excluded from training; they need not be in ``docs``. A
    language's threshold comes from perplexity quantiles, accurate to 0.1%, of its distinct held-out
    texts, so low-quality documents and duplicates do not affect it. It is the greater of the
    ``keep_quantile`` and the outlier fence, ``median + fence_steps * (Q3 - median)`` on a log scale.
    For small samples, the spread ``Q3 - median`` is at least what the standard deviation implies,
    and at least the weighted mean spread of all languages.

    A language without held-out text falls back to the highest threshold of the others, so it is
    mostly rejected if all its words are out of vocabulary. With no held-out text at all the
    threshold is null, and every document with words is kept.

    The threshold is inclusive, so ties get the same result. Documents in the training set score
    better than comparable unseen ones.

    A null language is treated as its own group. A null text or one without words has no perplexity
    and is not kept. Duplicate rows get the same result. Other columns are ignored.
    """
    held_out = store(held_out.select("doc_id", "text", "lang"))
    scores = store(
        compute_perplexities(
            docs.select(*held_out.columns).unionByName(held_out), model
        )
    )

    def join_scores(df: DataFrame) -> DataFrame:
        return null_safe_join(df.select(*row_key(), "lang"), scores, ROW_KEY)

    held_out_scores = (
        join_scores(held_out).select("lang", "text_hash", "perplexity").distinct()
    )
    thresholds, max_threshold = store_and_aggregate(
        _compute_thresholds(held_out_scores, keep_quantile, fence_steps),
        F.max("threshold"),
    )
    scored_docs = null_safe_join(store(join_scores(docs)), thresholds, ["lang"], "left")
    scored_docs = scored_docs.withColumn(
        "threshold", F.coalesce("threshold", F.lit(max_threshold))
    )
    within_threshold = F.col("perplexity") <= F.coalesce("threshold", F.lit(math.inf))
    return scored_docs.withColumn("kept", within_threshold.eqNullSafe(True))


def filter_quality(
    docs: DataFrame,
    model: LanguageModel,
    held_out: DataFrame,
    keep_quantile: float = KEEP_QUANTILE,
    fence_steps: float = OUTLIER_SPREAD_MULTIPLIER,
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`score_quality` marks as kept, unchanged."""
    join_keys = [*ROW_KEY, "lang"]
    scored_docs = score_quality(docs, model, held_out, keep_quantile, fence_steps)
    accepted_keys = scored_docs.filter("kept").select(*join_keys).distinct()
    return unwrap_rows(
        null_safe_join(wrap_rows(docs, "lang"), accepted_keys, join_keys)
    )
