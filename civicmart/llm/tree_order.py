"""Distributed row numbering and tree traversal, without collecting any group into a single task."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from civicmart.llm.execution import checkpoint_and_cleanup

# monotonically_increasing_id stores the row number in this many low bits, and the partition above.
_ROW_BITS = 33
# Each block holds 2 ** _BLOCK_BITS Euler tour steps.
_BLOCK_BITS = 9


def with_row_numbers(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Checkpoint the rows, and add a global zero-based row ``number`` in ``order_by`` order."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = checkpoint_and_cleanup(
        sorted_df.withColumn("number", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("number", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = np.cumsum(
        [
            0,
            *(
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0))
            ),
        ]
    )
    local_index = F.col("number") % (1 << _ROW_BITS)
    return sorted_df.withColumn("number", F.lit(offsets)[partition_id] + local_index)


def depth_first_order(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of a forest with its ``depth`` and zero-based ``position`` in its tree.

    Node ids are consecutive integers from 0, and a root's ``parent`` is null. Positions follow a
    pre-order traversal, visiting children in ascending order.

    An Euler tour enters and exits every node once. Each step points to its predecessor, and pointer
    jumping computes prefix sums along the tour. This runs first within blocks of adjacent nodes,
    which resolves any tree contained in one block. Only the remaining trees need joins, and the
    number of joins is logarithmic regardless of tree depth or width.
    """
    is_pending = F.col("before").isNotNull()
    steps = checkpoint_and_cleanup(_pointer_jump_in_blocks(_build_euler_tour(nodes)))
    resolved = steps.filter(~is_pending)
    pending = steps.filter(is_pending)
    predecessors = resolved.join(
        pending.select(F.col("before").alias("step")), "step", "left_semi"
    )
    cross_block_steps = checkpoint_and_cleanup(pending.unionByName(predecessors))
    while not cross_block_steps.filter(is_pending).isEmpty():
        cross_block_steps = checkpoint_and_cleanup(
            _pointer_jump(_pointer_jump(cross_block_steps))
        )
    steps = resolved.unionByName(cross_block_steps.join(pending, "step", "left_semi"))
    return steps.filter(F.col("step") % 2 == 0).select(
        F.shiftright("step", 1).alias("node"),
        (F.col("entered") - 1).alias("position"),
        (F.col("entered") - F.col("left") - 1).alias("depth"),
    )


def _build_euler_tour(nodes: DataFrame) -> DataFrame:
    """Build the Euler tour, where step 2n enters node n and step 2n + 1 exits it."""

    def build_step(step_id: Column, predecessor_id: Column, is_entry: int) -> Column:
        n_entered, n_exited = (F.lit(n).cast("long") for n in (is_entry, 1 - is_entry))
        fields = {
            "step": step_id,
            "before": predecessor_id,
            "entered": n_entered,
            "left": n_exited,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    last_children = (
        nodes.groupBy("parent").agg(F.max("node")).toDF("node", "last_child")
    )
    by_parent = with_row_numbers(nodes.select("parent", "node"), ["parent", "node"])
    lagged = by_parent.selectExpr(
        "number + 1 AS number", "struct(parent, node) AS previous"
    )
    joined = by_parent.join(lagged, "number", "left").join(
        last_children, "node", "left"
    )
    node, parent = F.col("node"), F.col("parent")
    previous_sibling = F.when(
        F.col("previous.parent") == parent, F.col("previous.node")
    )
    entry_step = build_step(
        2 * node, F.coalesce(2 * previous_sibling + 1, 2 * parent), 1
    )
    exit_step = build_step(
        2 * node + 1, F.coalesce(2 * F.col("last_child") + 1, 2 * node), 0
    )
    return joined.select(F.inline(F.array(entry_step, exit_step)))


def _pointer_jump_in_blocks(steps: DataFrame) -> DataFrame:
    """Pointer-jump within each block's array until every pointer is null or leaves the block."""

    def jump_block(block: Column, _: Column) -> Column:
        def jump_step(step: Column) -> Column:
            in_block = F.shiftright(step["before"], _BLOCK_BITS) == F.col("block")
            index = (step["before"] % (1 << _BLOCK_BITS)).cast("int")
            return F.when(in_block, _merge_steps(step, F.get(block, index))).otherwise(
                step
            )

        return F.transform(block, jump_step)

    sorted_steps = F.sort_array(F.collect_list(F.struct(*steps.columns))).alias("steps")
    blocks = steps.groupBy(F.shiftright("step", _BLOCK_BITS).alias("block")).agg(
        sorted_steps
    )
    initial_steps = F.col("steps").cast(ArrayType(steps.schema.toNullable()))
    iterations = F.sequence(F.lit(1), F.lit(_BLOCK_BITS))
    return blocks.select(F.inline(F.aggregate(iterations, initial_steps, jump_block)))


def _pointer_jump(steps: DataFrame) -> DataFrame:
    """Run one round of pointer jumping, merging each step with its predecessor via a self-join."""
    current, previous = (
        steps.select(F.struct("*").alias(name)) for name in ("own", "earlier")
    )
    # Give resolved steps a unique, non-matching join key; null keys would skew into one task.
    join_key = F.coalesce("own.before", -1 - F.col("own.step"))
    merged = F.nvl2(
        "earlier", _merge_steps(F.col("own"), F.col("earlier")), "own"
    ).alias("own")
    return (
        current.join(previous, join_key == F.col("earlier.step"), "left")
        .select(merged)
        .select("own.*")
    )


def _merge_steps(step: Column, predecessor: Column) -> Column:
    sums = (
        (step[name] + predecessor[name]).alias(name) for name in ("entered", "left")
    )
    return F.struct(
        step["step"].alias("step"), predecessor["before"].alias("before"), *sums
    )
