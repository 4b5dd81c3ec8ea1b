"""Posting lists for the pivot index, split to stay short as the number of vectors per pivot grows.

A list's name is a sequence of pivots. Each vector starts in the lists of its few nearest pivots.
Oversized lists are then replaced by sublists, whose names append more pivots in ascending order.

Splitting never separates a candidate pair. The pair shares several pivots, so the smallest one not
yet in the name is followed by the others in both signatures. Each member is posted under every
pivot for which that can hold (prefix filtering). The choice of lists to split therefore affects
the cost, but never the matches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    greatest,
    isnull,
    least,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from mixprep.operators.joins import lookup_join
from mixprep.session import materialize

# Maximum number of pivots in a list name. A thousand pivots allow over 100 billion such names.
MAX_NAME_LENGTH = 4

_POSTING_LIST_KEYS = ("label", "width", "name")


def with_posting_lists(
    signatures_df: DataFrame, lists_per_vector: int, min_shared: int, max_list_rows: int
) -> DataFrame:
    """Add a ``lists`` column with the names of all posting lists that contain each vector.

    Args:
        signatures_df: Materialized table with ``node``, ``label``, ``width``, ``signature`` and
            ``core``.
        lists_per_vector: Number of lists that each vector is in before splitting.
        min_shared: Members of a list that share this many pivots also share one of its sublists.
        max_list_rows: A longer list is split if its non-core members exceed half this limit and
            its sublists average less than half its length. The latter does not hold for a large
            cluster of near-duplicates, which appears in every sublist.
    """
    initial_names = transform(
        F.slice("signature", 1, lists_per_vector), lambda pivot: array(pivot)
    )
    projected_df = signatures_df.select("node", "label", "width", "signature", "core")
    postings = initial_postings = projected_df.withColumn(
        "name", explode(initial_names)
    )
    is_oversized = (col("members") > max_list_rows) & (
        2 * col("outside") > max_list_rows
    )
    for name_length in range(1, MAX_NAME_LENGTH):
        sublist_names = _sublist_names(name_length, min_shared)
        oversized_lists = _compute_list_sizes(
            postings.filter(size("name") == name_length)
        ).filter(is_oversized)
        if (oversized_lists := materialize(oversized_lists)).count() == 0:
            break
        lists_to_split = _select_lists_to_split(
            postings, oversized_lists, sublist_names
        )
        if lists_to_split.count() == 0:
            break
        new_names = when(isnull("pairs"), array("name")).otherwise(sublist_names)
        joined_df = lookup_join(
            postings, lists_to_split, _POSTING_LIST_KEYS, spread_by="node", how="left"
        )
        postings = materialize(
            joined_df.withColumn("name", explode(new_names)).drop("pairs")
        )
    if postings is initial_postings:
        return signatures_df.withColumn("lists", initial_names)
    lists_by_node = postings.groupBy("node").agg(collect_list("name").alias("lists"))
    return materialize(signatures_df.join(lists_by_node, "node"))


def _sublist_names(name_length: int, min_shared: int) -> Column:
    """Return the names of the sublists that a list member is posted to.

    A name that already has the required number of shared pivots is not extended.
    """
    remaining_pivots = sort_array(array_except("signature", "name"))
    if name_length > 1:
        remaining_pivots = F.filter(
            remaining_pivots, lambda pivot: pivot > element_at("name", -1)
        )
    num_needed = least(lit(min_shared), size("signature")) - name_length
    prefix = F.slice(
        remaining_pivots, 1, greatest(size(remaining_pivots) - num_needed + 1, lit(0))
    )
    extended_names = transform(prefix, lambda pivot: array_append("name", pivot))
    return when(num_needed > 0, extended_names).otherwise(array("name"))


def _compute_list_sizes(postings: DataFrame, *extra_keys: str) -> DataFrame:
    """Count each list's ``members``, non-core members (``outside``) and their product (``pairs``)."""
    member_count = count("*")
    non_core_count = count_if(~col("core"))
    pair_count = (non_core_count.cast("double") * member_count).alias("pairs")
    aggregations = (
        member_count.alias("members"),
        non_core_count.alias("outside"),
        pair_count,
    )
    return postings.groupBy(*_POSTING_LIST_KEYS, *extra_keys).agg(*aggregations)


def _select_lists_to_split(
    postings: DataFrame, oversized_lists: DataFrame, sublist_names: Column
) -> DataFrame:
    original_sizes = oversized_lists.select(
        *_POSTING_LIST_KEYS, col("members").alias("before")
    )
    members = lookup_join(
        postings, original_sizes, _POSTING_LIST_KEYS, spread_by="node"
    )
    sublist_sizes = _compute_list_sizes(
        members.withColumn("part", explode(sublist_names)), "before", "part"
    )
    sums = (F.sum(name).alias(name) for name in ("pairs", "outside"))
    split_totals = sublist_sizes.groupBy(*_POSTING_LIST_KEYS, "before").agg(*sums)
    halves_avg_size = 2 * col("pairs") < col("before") * col("outside")
    return materialize(
        split_totals.filter(halves_avg_size).select(*_POSTING_LIST_KEYS, "pairs")
    )
