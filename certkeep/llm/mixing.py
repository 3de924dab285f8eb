"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions.

Each source is assigned the sampling rate that yields its target share. Each document's copy count
is drawn from a Poisson distribution with that mean, by inverse transform sampling on a hash.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certkeep.llm.columns import restore_columns, prefix_columns, deterministic_uniform
from certkeep.llm.staging import get_shuffle_partitions, write_staging_table

_COPIES_PER_ROW = 64


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the ``size``, ``target_share`` and required sampling ``rate`` of each ``source``.

    A document's size is its UTF-8 byte length plus one for a terminator, so null and empty texts
    count as 1. ``weights`` need not sum to 1, and omitted sources get weight 0. By default a source
    is weighted by ``size ** exponent``: 1 preserves the input mix and 0 weights all sources equally.
    The target size is ``epochs`` times the input size. A null source is treated as a regular source.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("weights and epochs must be finite and not negative")
    doc_size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    sources = docs.groupBy("source").agg(F.sum(doc_size).alias("size"))
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", exponent))
    else:
        weight_rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = docs.sparkSession.createDataFrame(
            weight_rows, "name string, weight double"
        )
        sources = sources.join(
            weights_df, F.col("source").eqNullSafe(weights_df.name), "left"
        )
    sources = write_staging_table(sources.fillna({"weight": 0.0}))
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * float(epochs * (total_size or 0)) / F.col("size")
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def _with_poisson_cdf(rates: DataFrame) -> DataFrame:
    """Add ``cumulative``, the unnormalized Poisson CDF at ``fewest``, ``fewest + 1`` and so on.

    It covers ten standard deviations on each side of the mean; no 53-bit draw can fall outside that.
    Each mass is computed from the previous one to avoid ``exp(-rate)``, which underflows at high rates.
    """
    rate = F.col("rate")
    half_width = 10 * F.sqrt(rate) + 20

    def accumulate_mass(acc: Column, count: Column) -> Column:
        mass = acc.mass * rate / count
        sums = F.array_append(acc.sums, F.element_at(acc.sums, -1) + mass)
        return F.struct(mass.alias("mass"), sums.alias("sums"))

    initial_state = F.struct(
        F.lit(1.0).alias("mass"), F.array(F.lit(1.0)).alias("sums")
    )
    counts = F.sequence(F.col("fewest") + 1, F.ceil(rate + half_width))
    return rates.withColumn(
        "fewest", F.greatest(F.floor(rate - half_width), F.lit(0))
    ).withColumn(
        "cumulative",
        F.aggregate(counts, initial_state, accumulate_mass, lambda acc: acc.sums),
    )


def _poisson_quantile(probability: Column) -> Column:
    """Return the smallest count whose cumulative probability exceeds ``probability``."""
    threshold = probability * F.element_at("cumulative", -1)
    return F.col("fewest") + F.size(
        F.filter("cumulative", lambda total: total <= threshold)
    )


def resample_documents(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Poisson-sample documents with replacement at the ``rate`` of their ``source``, then shuffle.

    Preserves the input columns and adds or overwrites ``copy`` (zero-based) and ``shuffle_key``, the
    output sort key. Sources without a rate are dropped. Sampling depends only on the seed, ID and
    text, so duplicate rows get the same copy count and results are independent of partitioning.
    """
    cdf_df = write_staging_table(_with_poisson_cdf(rates.select("source", "rate")))
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text").alias("identity")
    sampled_df = (
        docs.select(*prefix_columns(docs), doc_hash)
        .join(cdf_df, F.col("own_source").eqNullSafe(cdf_df.source))
        .withColumn("copies", _poisson_quantile(deterministic_uniform("identity")))
        .filter("copies > 0")
    )
    last_copy = F.col("copies") - 1
    batches_df = sampled_df.withColumn(
        "first", F.explode(F.sequence(F.lit(0), last_copy, F.lit(_COPIES_PER_ROW)))
    )
    if not cdf_df.filter(F.col("rate") > _COPIES_PER_ROW).isEmpty():
        # Repartition to avoid skew: a tiny source with a large share would be exploded in one task.
        batches_df = batches_df.repartition(
            get_shuffle_partitions(docs.sparkSession), "identity", "first"
        )
    copy_indices = F.sequence(
        "first", F.least(F.col("first") + (_COPIES_PER_ROW - 1), last_copy)
    )
    input_columns = restore_columns(docs, without=("copy", "shuffle_key"))
    return (
        batches_df.withColumn("copy", F.explode(copy_indices))
        .select(
            *input_columns, "copy", F.xxhash64("identity", "copy").alias("shuffle_key")
        )
        .orderBy("shuffle_key")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return a shuffled corpus in which each source has its target share of bytes, in expectation.

    See ``compute_sampling_rates`` for the target shares and ``resample_documents`` for the output
    rows. Texts are never truncated, and empty input gives empty output.
    """
    return resample_documents(
        docs, compute_sampling_rates(docs, weights, exponent, epochs), seed
    )
