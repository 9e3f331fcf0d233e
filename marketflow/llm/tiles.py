"""Partition neighbourhoods into bounded-size blocks and schedule the block pairs to compare.

A pair of blocks is a *tile*. A *schedule* gives each neighbourhood member its ``block``, out of the
neighbourhood's ``blocks``, and the blocks to compare it with: ``partners`` consecutive blocks from
``first``, wrapping around. Schedules use narrow rows; texts are joined only once tiles are known.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
)

from marketflow.llm import rows
from marketflow.plans.staging import stage

ROW_KEY_COLUMNS = ["doc_id", "hash"]
TILE_KEY_COLUMNS = ("neighbourhood", "band", "low", "high")

# Upper bounds on the average block size.
BLOCK_DOCUMENTS = 512
_BLOCK_BYTES = 2 << 20


def assign_blocks(members_df: DataFrame, block: int) -> DataFrame:
    """Hash-partition each neighbourhood's members into as many blocks as their size requires."""
    counted_df = _with_block_count(members_df, ["neighbourhood"], block)
    return counted_df.withColumn("block", pmod("hash", "blocks"))


def schedule_all_pairs(blocked_df: DataFrame) -> DataFrame:
    """Pair every block with all blocks in its neighbourhood."""
    return blocked_df.withColumns({"first": lit(0), "partners": col("blocks")})


def schedule_adjacent_pairs(blocked_df: DataFrame) -> DataFrame:
    """Pair each block with itself and its adjacent blocks. Exhaustive for up to two blocks."""
    first_partner = expr("greatest(block - 1, 0)")
    num_partners = expr("least(block + 2, blocks)") - first_partner
    return blocked_df.withColumns({"first": first_partner, "partners": num_partners})


def schedule_cross_component_pairs(
    blocked_df: DataFrame, components: DataFrame, block: int
) -> DataFrame:
    """Schedule every pair of members that is not already in the same connected component.

    A component larger than one block gets its own group (``lot``) of blocks, which are not paired
    with each other. The neighbourhood's remaining members form one more group, whose blocks are.
    """
    labels = components.withColumnRenamed("node", "doc_id")
    labelled_df = stage(
        blocked_df.drop("block", "blocks").join(labels, "doc_id", "left")
    )
    # The struct makes the join key null-safe, so the group without a component still matches.
    group_key = struct(expr("if(blocks > 1, component, NULL) AS component"))
    counted_df = _with_block_count(labelled_df, ["neighbourhood", "component"], block)
    members_df = counted_df.withColumn("lot", group_key).drop("blocks")

    neighbourhood_window = Window.partitionBy("neighbourhood")
    block_groups = (
        members_df.groupBy("neighbourhood", "lot")
        .agg(_block_count(block).alias("width"))
        .withColumn("first", F.sum("width").over(neighbourhood_window.orderBy("lot")))
        .withColumn("blocks", F.sum("width").over(neighbourhood_window))
        .withColumn("partners", expr("blocks - if(lot.component IS NULL, 0, width)"))
    )
    joined_df = members_df.join(
        rows.broadcast_if_small(stage(block_groups)), ["neighbourhood", "lot"]
    )
    block_id = col("first") - 1 - pmod("hash", "width")
    return joined_df.filter("partners > 0").withColumn("block", block_id)


def members(schedule: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each member's text once per tile, identified by the blocks ``low`` and ``high``."""
    partner_blocks = expr(
        "transform(sequence(first, first + partners - 1), step -> step % blocks)"
    )
    return (
        texts.join(schedule, ROW_KEY_COLUMNS)
        .withColumn("other", explode(partner_blocks))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(*TILE_KEY_COLUMNS, "block", "doc_id", "digest", "copies", "text")
    )


def _block_count(block: int) -> Column:
    required_blocks = greatest(count("*") / block, F.sum("bytes") / _BLOCK_BYTES)
    return least(ceil(required_blocks), count("*"))


def _with_block_count(
    members_df: DataFrame, group_cols: list[str], block: int
) -> DataFrame:
    """Add ``blocks``, the block count of each row's group. Only the few large groups are joined."""
    block_counts = members_df.groupBy(*group_cols).agg(
        _block_count(block).alias("blocks")
    )
    large_groups = rows.broadcast_if_small(stage(block_counts.filter("blocks > 1")))
    return members_df.join(large_groups, group_cols, "left").fillna(1, "blocks")
