"""Suffix array and longest common prefix (LCP) array of many strings, using built-in Spark functions.

Suffixes are sorted by prefix doubling with discarding (Manber and Myers 1993; Dementiev,
Kärkkäinen, Mehnert and Sanders 2008). A suffix's `rank` is the number of smaller suffixes, so it
stays valid after the suffix is discarded, and each iteration only processes the remaining ties.
Keys are aggregated before they are ranked, so a frequent symbol or string does not cause partition
skew.

The input has one row per symbol: its `position` (consecutive within a string), the number of
symbols `before` it in that string, the `length` of its suffix, and its `rank` from
`rank_repeated`.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.operators.ordered import assign_range_blocks, with_preceding_aggregates
from skyledger.sources.folders import materialize

END = -1
# Adaptive query execution replans after every stage, so materialize periodically to limit join chains.
LEVELS_PER_QUERY = 3


@dataclass(frozen=True)
class SuffixArray:
    """All `suffixes` with their final rank. Identical suffixes have the same rank.

    `levels[k]` ranks suffixes by their first 2**k symbols, and only includes those that share that
    prefix with another suffix.
    """

    suffixes: DataFrame
    levels: list[DataFrame]


def _add_smaller_key_count(
    counts_df: DataFrame, group_cols: list[str], key_col: str, block_id: Column
) -> DataFrame:
    """Add `smaller`, the sum of `count` over smaller keys, computed per block and then across blocks."""

    def exclusive_prefix_sum(*partition_cols: str, order_col: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col("count")

    blocks_df = counts_df.withColumn("block", block_id)
    blocks_df = blocks_df.withColumn(
        "in_block", exclusive_prefix_sum(*group_cols, "block", order_col=key_col)
    )
    # Derive each block's total from its running sum so that both branches reuse one shuffle.
    block_offsets_df = (
        blocks_df.groupBy(*group_cols, "block")
        .agg(F.max(F.col("in_block") + F.col("count")).alias("count"))
        .select(
            *group_cols,
            "block",
            exclusive_prefix_sum(*group_cols, order_col="block").alias("carried"),
        )
    )
    smaller_count = (F.col("carried") + F.col("in_block")).alias("smaller")
    return blocks_df.join(block_offsets_df, [*group_cols, "block"]).select(
        *group_cols, key_col, "count", smaller_count
    )


def rank_repeated(df: DataFrame, digest_col: str) -> DataFrame:
    """Keep rows whose binary digest occurs more than once, and replace the digest with its `rank`."""
    counts_df = materialize(df.groupBy(digest_col).count().filter("count > 1"))
    first_twelve_bits = F.substring(F.hex(digest_col), 1, 3)
    ranks_df = _add_smaller_key_count(counts_df, [], digest_col, first_twelve_bits)
    return lookup_join(
        df, ranks_df.select(digest_col, F.col("smaller").alias("rank")), digest_col
    ).drop(digest_col)


def _prefix_doubling_step(
    tied_df: DataFrame, ranked_df: DataFrame, prefix_length: int, block_size: int
) -> DataFrame:
    """Break ties on the first `prefix_length` symbols using the rank of the suffix that follows them."""
    next_ranks_df = ranked_df.filter(F.col("before") >= prefix_length).select(
        (F.col("position") - prefix_length).alias("position"),
        F.col("rank").alias("next"),
    )
    pairs_df = (
        tied_df.drop("tied")
        .join(next_ranks_df, "position", "left")
        .fillna({"next": END})
    )
    counts_df = pairs_df.groupBy("rank", "next").count()
    rank_offsets_df = _add_smaller_key_count(
        counts_df, ["rank"], "next", F.floor(F.col("next") / block_size)
    )
    return pairs_df.join(rank_offsets_df, ["rank", "next"]).select(
        *("position", "before", "length"),
        (F.col("rank") + F.col("smaller")).alias("rank"),
        ((F.col("count") > 1) & (F.col("length") >= 2 * prefix_length)).alias("tied"),
    )


def build_suffix_array(symbols_df: DataFrame) -> SuffixArray:
    """Sort all suffixes. The iteration count is logarithmic in the length of the longest repeat."""
    current_df = symbols_df.select(
        "position", "before", "length", "rank", F.lit(True).alias("tied")
    )
    resolved_dfs = []
    levels = []
    block_size = 2 * math.isqrt(symbols_df.count()) + 1
    while True:
        prefix_length = 2 ** len(levels)
        tied_df = current_df.filter("tied")
        levels.append(tied_df.select("position", "rank"))
        ranked_df = reduce(DataFrame.union, [*resolved_dfs, current_df])
        if tied_df.filter(F.col("length") > prefix_length).isEmpty():
            return SuffixArray(ranked_df.select("position", "length", "rank"), levels)
        resolved_dfs.append(current_df.filter("NOT tied"))
        current_df = materialize(
            _prefix_doubling_step(tied_df, ranked_df, prefix_length, block_size)
        )


def build_lcp_array(suffix_array: SuffixArray) -> DataFrame:
    """Build the LCP array: one row per distinct suffix, with its `rank`, `length` and `first` position.

    `lcp` is the length of the prefix shared with the preceding suffix in sort order, whose first
    position is `previous`. It is accumulated over the levels, longest prefix first.
    """
    distinct_df = materialize(
        suffix_array.suffixes.groupBy("rank").agg(
            F.min("position").alias("first"),
            F.min("length").alias("length"),
            F.count("*").alias("n"),
        )
    )
    predecessors_df = distinct_df.selectExpr(
        "rank + n AS rank", "first AS previous", "length AS other_length"
    )
    lcp_df = distinct_df.join(predecessors_df, "rank", "left").withColumn(
        "lcp", F.lit(0)
    )
    for level, level_df in reversed(list(enumerate(suffix_array.levels))):
        for side in ("first", "previous"):
            probe_df = lcp_df.withColumn("position", F.col(side) + F.col("lcp"))
            lcp_df = probe_df.join(
                level_df.toDF("position", f"{side}_rank"), "position", "left"
            )
        extended_lcp = F.col("lcp") + 2**level
        ranks_match = F.col("first_rank") == F.col("previous_rank")
        lcp = F.when(
            ranks_match & (extended_lcp <= F.least("length", "other_length")),
            extended_lcp,
        )
        lcp_df = lcp_df.withColumn("lcp", F.nvl(lcp, "lcp")).drop(
            "first_rank", "previous_rank"
        )
        if level % LEVELS_PER_QUERY == 0:
            lcp_df = materialize(lcp_df.drop("position"))
    return lcp_df.select("rank", "length", "first", "previous", "lcp")


def lcp_intervals(lcp_df: DataFrame, max_depth: int) -> DataFrame:
    """Return the `interval` containing each LCP array entry at each `depth`.

    An interval contains all suffixes that share their first `depth` symbols, and is identified by
    its starting rank.
    """
    depths = F.sequence(F.lit(1), F.least("length", F.lit(max_depth)))
    interval_start = F.when(F.col("lcp") < F.col("depth"), F.col("rank"))
    blocks_df = assign_range_blocks(
        lcp_df.withColumn("depth", F.explode(depths)), ["depth", "rank"]
    )
    return with_preceding_aggregates(
        blocks_df, ["depth"], ["rank"], opened=(F.max, interval_start)
    ).select("depth", F.nvl(interval_start, "opened").alias("interval"), "first")


def find_repeated_runs(suffix_array: SuffixArray, max_depth: int) -> DataFrame:
    """Find runs of symbols (`position`, `run_length`) that also occur at an earlier position.

    Every such run of up to `max_depth` symbols is included, possibly as the prefix of a longer one.
    Runs from identical or lexicographically adjacent suffixes are reported at full length.
    """
    lcp_df = build_lcp_array(suffix_array)
    first_positions_df = lcp_df.select("rank", "first")
    duplicates_df = lookup_join(
        suffix_array.suffixes, first_positions_df, "rank"
    ).filter("position > first")
    intervals_df = materialize(lcp_intervals(lcp_df, max_depth))
    earliest_df = intervals_df.groupBy("depth", "interval").agg(
        F.min("first").alias("earliest")
    )
    repeated_prefixes_df = lookup_join(
        intervals_df, earliest_df, ["depth", "interval"]
    ).filter("first > earliest")
    runs_df = (
        duplicates_df.select("position", "length")
        .union(lcp_df.filter("lcp > 0").select(F.greatest("first", "previous"), "lcp"))
        .union(repeated_prefixes_df.select("first", "depth"))
    )
    return runs_df.groupBy("position").agg(F.max("length").alias("run_length"))
