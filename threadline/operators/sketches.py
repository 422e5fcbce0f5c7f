"""Approximate answers with stated error bounds, for tables too large to count exactly.

Distinct counts use HyperLogLog++ (`approx_count_distinct`) and quantiles the
Greenwald-Khanna sketch behind `percentile_approx`; both are mergeable
aggregates with map-side partial results. Frequent title words use
Misra-Gries summaries: each input partition keeps at most k counters, the
summaries are merged by summing per word (a distributed aggregate), and every
estimate undercounts by at most T / (k + 1) for T tokens in total.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from typing import TYPE_CHECKING

from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

from threadline.operators.analytics import title_words
from threadline.session import cut_lineage

if TYPE_CHECKING:
    import pandas as pd

# The word sketch runs on executors; its code travels with the job, so workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative standard deviations giving the stated bounds (5% and 2%) with a margin of about
# 5 sigma: 2^14 and 2^16 registers per group, a fixed size whatever the data volume.
AUTHORS_RSD = 0.01
POSTS_RSD = 0.0045

# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000

# Frequent words: every word at SUPPORT_SHARE of all tokens is reported, and counters per
# summary bound the undercount to ERROR_SHARE of all tokens.
SUPPORT_SHARE = 0.001
ERROR_SHARE = 0.0001


def approx_distinct_authors_per_community(sightings: DataFrame, rsd: float = AUTHORS_RSD) -> DataFrame:
    """Per exact community: estimated distinct authors, leaving out null and empty names."""
    author = F.when(F.col("author") != "", F.col("author"))
    return sightings.groupBy("subreddit").agg(
        F.approx_count_distinct(author, rsd).cast("long").alias("authors_estimate"))


def approx_distinct_posts_per_day(sightings: DataFrame, rsd: float = POSTS_RSD) -> DataFrame:
    """Per run date: estimated distinct non-null post ids."""
    return sightings.groupBy("ds").agg(
        F.approx_count_distinct("id", rsd).cast("long").alias("posts_estimate"))


def approx_score_quantiles_per_community(served: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per non-null community: the exact count of scores and approximate 50th, 90th, 99th percentiles."""
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return (served.where(F.col("subreddit").isNotNull()).groupBy("subreddit")
            .agg(F.count("score").alias("n"), q.alias("q"))
            .select("subreddit", "n", *[F.col("q")[i].cast("int").alias(name)
                                         for i, name in enumerate(["p50", "p90", "p99"])]))


def _merge_counters(counters: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: keep at most k counters, lowering all by the (k+1)-th largest."""
    if len(counters) <= k:
        return counters
    cut = counters.nlargest(k + 1).iloc[-1]
    reduced = counters - cut
    return reduced[reduced > 0]


def _misra_gries(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    # pandas runs inside the tasks only; the rest of the library does not need it.
    import pandas as pd

    counters = pd.Series(dtype="int64")
    tokens = 0
    for batch in batches:
        tokens += len(batch)
        counts = batch["word"].value_counts()
        counters = counters.add(counts, fill_value=0).astype("int64")
        if len(counters) > 8 * k:  # reducing rarely keeps the error bound and saves most of the work
            counters = _merge_counters(counters, k)
    counters = _merge_counters(counters, k)
    # The null word carries this partition's token count.
    yield pd.DataFrame({"word": [None] + list(counters.index),
                        "n": [tokens] + [int(v) for v in counters.to_numpy()]})


def frequent_words(words: DataFrame, support_share: float = SUPPORT_SHARE,
                   error_share: float = ERROR_SHARE) -> DataFrame:
    """Words of a one-column `word` DataFrame whose share of all tokens is about `support_share`
    or more, with undercounting estimates.

    Every word at or above `support_share` is reported, none below
    `support_share - error_share`, and each estimate is within
    `error_share` of all tokens below the true count.
    """
    k = int(1 / error_share)
    summaries = words.select("word").mapInPandas(partial(_misra_gries, k=k), "word string, n long")
    # Materialised once: the total and the report both read the merged summaries.
    merged = cut_lineage(summaries.groupBy("word").agg(F.sum("n").alias("n")))
    total = merged.where(F.col("word").isNull()).agg(F.sum("n")).first()[0] or 0
    return (merged.where(F.col("word").isNotNull()
                         & (F.col("n") >= F.lit((support_share - error_share) * total)))
            .select("word", F.col("n").alias("count_estimate")))


def approx_top_title_words(sightings: DataFrame) -> DataFrame:
    """Frequent title words of all sightings with bounded counting error."""
    return frequent_words(title_words(sightings))
