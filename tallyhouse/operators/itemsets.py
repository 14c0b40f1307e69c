"""Frequent pair and itemset mining with exact support counts.

Both operators take `basket_items`: a materialized table of distinct, non-null (basket, item) rows.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_all
from tallyhouse.operators.grouped import top_n_per_group
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.partitions import (
    limit_split_size,
    spread,
    estimate_task_count,
)
from tallyhouse.sources.scratch import materialize, release

# Baskets are split into tiles of about this many items, so no row or task holds an entire large basket.
TILE_SIZE = 256
# An item's id modulo this value is the number of large baskets it is pruned from during pair generation.
PRUNING_THRESHOLD = 16
# From this bit up, an item's id encodes log2 of its basket count, so that rarer items sort first.
FREQUENCY_BIT = 57
# Target number of pair occurrences per task, so that the task's hash table fits in memory.
PAIRS_PER_TASK = 2_000_000


def _slice_after(array_col: str, index: str) -> Column:
    return F.slice(array_col, F.col(index) + 2, F.array_size(array_col))


def _pair_with_greater_ids(ids: str, other_ids: str) -> Column:
    """Map each element of `ids` to a struct of that id and all `other_ids` greater than it."""
    return F.transform(
        ids,
        lambda a: F.struct(
            a.alias("a"), F.filter(other_ids, lambda b: b > a).alias("partners")
        ),
    )


def _generate_pair_partners(tiles: DataFrame, num_partitions: int) -> DataFrame:
    """Pair each item `a` with its greater-id `partners`, within and across tiles. Each pair occurs once per basket."""
    within_tile = tiles.select("ids", F.posexplode("ids").alias("index", "a")).select(
        "a", _slice_after("ids", "index").alias("partners")
    )
    tile = F.col("tile")
    last_tile = F.col("tiles") - 1
    earlier_tiles = tiles.filter(tile < last_tile).select(
        "basket",
        tile.alias("low"),
        F.explode(F.sequence(tile + 1, last_tile)).alias("high"),
        "ids",
    )
    later_tiles = tiles.filter(tile > 0).select(
        "basket",
        F.explode(F.sequence(F.lit(0), tile - 1)).alias("low"),
        tile.alias("high"),
        F.col("ids").alias("later_ids"),
    )
    join_keys = ["basket", "low", "high"]
    across_tiles = (
        earlier_tiles.repartition(num_partitions, *join_keys)
        .hint("merge")
        .join(later_tiles.repartition(num_partitions, *join_keys), join_keys)
        .select(
            F.inline(
                F.concat(
                    _pair_with_greater_ids("ids", "later_ids"),
                    _pair_with_greater_ids("later_ids", "ids"),
                )
            )
        )
    )
    return within_tile.unionByName(across_tiles).filter(F.array_size("partners") > 0)


def _count_cooccurrences(tiles: DataFrame) -> DataFrame:
    """Count the `baskets` containing each pair (a, b) with a < b in the materialized tiles.

    Most pairs occur only once, so map-side aggregation would save little. Instead, each item's partners are shuffled
    as one array and exploded only in the task that counts them. Pairs are partitioned by the rarer item, so popular
    items don't cause skew.
    """
    size = F.array_size("ids").cast("long")
    (estimated_pairs,) = tiles.agg(
        F.zeroifnull(F.sum(size * (size * F.col("tiles") - 1) / 2))
    ).first()
    num_partitions = max(
        estimate_task_count(tiles), math.ceil(estimated_pairs / PAIRS_PER_TASK)
    )
    partners = _generate_pair_partners(tiles, num_partitions).repartition(
        num_partitions, "a"
    )
    return (
        partners.select("a", F.explode("partners").alias("b"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("baskets"))
    )


def _pruned_cooccurrences(candidates: DataFrame, large_baskets: DataFrame) -> DataFrame:
    """Return a row (a, b) for each large basket that contains a candidate pair with at least one item pruned."""
    directed_pairs = candidates.selectExpr(
        "a", "b", "stack(2, a, b, b, a) AS (id, other)"
    )
    pruned = lookup(
        directed_pairs,
        large_baskets.filter("spared").select("id", "basket"),
        ["id"],
        "inner",
    )
    matched = lookup(
        pruned,
        large_baskets.select("basket", F.col("id").alias("other")),
        ["basket", "other"],
        "semi",
    )
    return matched.select("a", "b", "basket").distinct().drop("basket")


def _count_pairs(
    basket_items: DataFrame,
    items: DataFrame,
    large_baskets: DataFrame,
    min_baskets: int,
    tile_size: int,
) -> DataFrame:
    """Return the frequent pairs (a, b) of item ids with their support count in `baskets`."""
    encoded = lookup(
        basket_items, items.select("item", "id", "spared_in"), ["item"], "inner"
    )
    num_tiles = F.ceil(F.count("*") / tile_size).cast("int")
    tile_counts = materialize(
        large_baskets.filter(~F.col("spared"))
        .groupBy("basket")
        .agg(num_tiles.alias("tiles"))
    )
    tiled = (
        lookup(
            encoded.filter(~_is_pruned()),
            tile_counts,
            ["basket"],
            key_source=basket_items,
        )
        .fillna({"tiles": 1})
        .select("basket", "tiles", F.pmod(F.hash("id"), "tiles").alias("tile"), "id")
    )
    keys = ["basket", "tiles", "tile"]
    tiles = materialize(
        spread(tiled, *keys)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    pruned_bound = F.least(
        F.col("a") % PRUNING_THRESHOLD, F.col("b") % PRUNING_THRESHOLD
    )
    with limit_split_size(tiles.sparkSession):
        candidates = materialize(
            _count_cooccurrences(tiles).filter(
                F.col("baskets") + pruned_bound >= min_baskets
            )
        )
    pruned = _pruned_cooccurrences(
        candidates.filter(pruned_bound > 0), large_baskets
    ).withColumn("baskets", F.lit(1))
    pair_counts = (
        candidates.unionByName(pruned)
        .groupBy("a", "b")
        .agg(F.sum("baskets").alias("baskets"))
    )
    frequent = materialize(pair_counts.filter(F.col("baskets") >= min_baskets))
    release(tile_counts, tiles, candidates)
    return frequent


def _is_pruned() -> Column:
    return F.coalesce(F.array_contains("spared_in", F.col("basket")), F.lit(False))


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find the item pairs that co-occur in at least `min_baskets` baskets.

    Returns item_a < item_b, the pair's support count in `baskets`, and each item's own in baskets_a and baskets_b.
    Two pruning rules limit candidate generation while keeping the result exact:

    - An item in fewer than `min_baskets` baskets cannot be part of a frequent pair.
    - The smallest basket that a frequent pair shares is among neither item's `min_baskets - 1` largest. So each item
      is pruned from up to that many of its baskets that exceed `tile_size`. A join then adds the pruned occurrences
      to the counts of the pairs found in other baskets. This keeps huge baskets with little overlap cheap.
    """
    large_sizes = materialize(
        basket_items.groupBy("basket").count().filter(F.col("count") > tile_size)
    )
    large_baskets = materialize(lookup(basket_items, large_sizes, ["basket"], "inner"))
    largest_baskets = top_n_per_group(
        large_baskets,
        ["item"],
        [F.desc("count"), "basket"],
        min(min_baskets, PRUNING_THRESHOLD) - 1,
    )
    base_id = (
        F.shiftleft(F.floor(F.log2("baskets")), FREQUENCY_BIT)
        + F.monotonically_increasing_id() * PRUNING_THRESHOLD
    )
    items = materialize(
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
        .join(
            largest_baskets.groupBy("item").agg(
                F.collect_list("basket").alias("spared_in")
            ),
            "item",
            "left",
        )
        .withColumn("id", base_id + F.zeroifnull(F.array_size("spared_in")))
    )
    large_encoded = materialize(
        lookup(large_baskets, items, ["item"], "inner").select(
            "basket", "id", _is_pruned().alias("spared")
        )
    )
    pair_counts = _count_pairs(
        basket_items, items, large_encoded, min_baskets, tile_size
    )
    release(large_sizes, large_baskets, large_encoded)

    decoded = pair_counts
    for side in ("a", "b"):
        details = items.select(
            F.col("id").alias(side),
            F.struct("item", "baskets").alias(f"{side}_details"),
        )
        decoded = lookup(decoded, details, [side], "inner", key_source=pair_counts)
    first = F.least("a_details", "b_details")
    second = F.greatest("a_details", "b_details")
    return decoded.select(
        first["item"].alias("item_a"),
        second["item"].alias("item_b"),
        "baskets",
        first["baskets"].alias("baskets_a"),
        second["baskets"].alias("baskets_b"),
    )


def frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Return sorted `items` and their `baskets` count for itemsets of size 2 to `max_size` meeting `min_baskets`.

    Intended for a minimum support that is a fraction of all baskets: at most (mean basket size / fraction) items
    are then frequent, which bounds the size of a filtered basket. As in Apriori, each level extends only frequent
    itemsets by one item, so a large basket is never expanded into all its subsets.
    """
    frequent_items = materialize(
        basket_items.groupBy("item")
        .count()
        .filter(F.col("count") >= min_baskets)
        .select("item")
    )
    baskets = materialize(
        lookup(basket_items, frequent_items, ["item"], "semi")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("rest"))
        .filter(F.array_size("rest") > 1)
        .groupBy("rest")
        .agg(F.count("*").alias("copies"))
    )
    prefixes = baskets.select("*", F.posexplode("rest").alias("index", "item")).select(
        F.array("item").alias("items"),
        _slice_after("rest", "index").alias("rest"),
        "copies",
    )
    levels = []
    for size in range(2, max_size + 1):
        candidates = prefixes.select(
            "*", F.posexplode("rest").alias("index", "item")
        ).withColumn("items", F.array_append("items", F.col("item")))
        support_counts = candidates.groupBy("items").agg(
            F.sum("copies").alias("baskets")
        )
        levels.append(
            materialize(support_counts.filter(F.col("baskets") >= min_baskets))
        )
        previous_prefixes = prefixes
        if size < max_size:
            frequent = lookup(candidates, levels[-1].select("items"), ["items"], "semi")
            next_prefixes = frequent.select(
                "items", _slice_after("rest", "index").alias("rest"), "copies"
            )
            prefixes = materialize(next_prefixes.filter(F.array_size("rest") > 0))
        release(previous_prefixes)
    release(frequent_items, baskets)
    return union_all(levels)
