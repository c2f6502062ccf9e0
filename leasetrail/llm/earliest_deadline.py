"""Earliest-deadline-first order of very many unit jobs, computed by ranges of slots with built-in functions only.

Going slot by slot is sequential, but two facts let ranges work side by side (Dekel and Sahni, "Parallel Scheduling
Algorithms", 1983). A job that its own range has no room for will have none once earlier ranges add their leftovers.
And a job that is due within its range always runs there. So only the jobs whose windows cross a range's end need
settling between ranges, which is the same problem again with whole ranges in place of slots.

Each level has `fan_out` times fewer cells than the one below. The result is exactly that of the sequential order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from leasetrail.functions.binding import bind_once
from leasetrail.session import materialize
from leasetrail.toolkit.keyed import stack

FAN_OUT = 256

_QUEUE_SCHEMA = (
    "struct<waiting:array<bigint>,placed:array<struct<key:bigint,slot:bigint>>>"
)


def schedule_earliest_deadline_first(
    jobs: DataFrame, slots: int, fan_out: int = FAN_OUT
) -> DataFrame:
    """The `key` and `slot` of the jobs that run in the first `slots` slots.

    A job has a `release`, a `deadline` before which it is due, and a distinct `key` that sorts jobs by deadline and
    breaks ties. All deadlines must be feasible. A task holds `fan_out` cells of jobs, and above the lowest level a cell
    has only jobs whose windows cross one boundary.
    """
    cells = jobs.select(
        col("release").alias("cell"),
        "key",
        "deadline",
        lit(0).cast("long").alias("reserved"),
    )
    return _place(cells, 1, slots, fan_out).filter(col("slot") < slots)


def _place(jobs: DataFrame, width: int, slots: int, fan_out: int) -> DataFrame:
    """A `slot` in the right cell for each `key`, where a cell has `width` slots, some of them `reserved`."""
    span = width * fan_out
    group = expr(f"cell div {fan_out}")
    if span < slots:
        jobs = materialize(jobs)
        crosses = col("deadline").isNotNull() & (col("deadline") > (group + 1) * span)
        due = jobs.filter(~crosses)
        crossing = jobs.filter(crosses)
        left_over = _run_queues(jobs, width, fan_out).select(
            explode("waiting").alias("key"), lit(1).alias("delay")
        )
        coarse = stack(
            crossing.join(left_over, "key", "left")
            .withColumn("cell", group + zeroifnull("delay"))
            .drop("delay"),
            due.groupBy(group.alias("cell")).agg(
                (F.sum("reserved") + F.count("key")).alias("reserved")
            ),
        )
        settled = crossing.join(_place(coarse, span, slots, fan_out), "key")
        first_cell = greatest("cell", expr(f"slot div {span} * {fan_out}"))
        jobs = stack(due, settled.withColumn("cell", first_cell).drop("slot"))
    return _run_queues(jobs, width, fan_out).select(inline("placed"))


def _run_queues(jobs: DataFrame, width: int, fan_out: int) -> DataFrame:
    """Per group of `fan_out` cells, the jobs that it has `placed` on its own and the keys that are left `waiting`."""

    def with_room(cell: Column, index: Column) -> Column:
        start = cell["cell"] * width + cell["reserved"]
        following = get("cells", index + 1)["cell"]
        end = coalesce(following, (col("group") + 1) * fan_out) * width
        return struct(
            cell["keys"].alias("keys"),
            start.alias("start"),
            (end - start).alias("room"),
        )

    def step(queue: Column, cell: Column) -> Column:
        def serve(ready: Column) -> Column:
            count = least(cell["room"], size(ready)).cast("int")
            placed = transform(
                F.slice(ready, 1, count),
                lambda key, index: _placement_struct(key, cell["start"] + index),
            )
            waiting = F.slice(ready, count + 1, size(ready))
            return struct(
                waiting.alias("waiting"),
                concat(queue["placed"], placed).alias("placed"),
            )

        return bind_once(sort_array(concat(queue["waiting"], cell["keys"])), serve)

    empty = struct(array(), array()).cast(_QUEUE_SCHEMA)
    return (
        jobs.withColumn("group", expr(f"cell div {fan_out}"))
        .repartition("group")
        .groupBy("group", "cell")
        .agg(collect_list("key").alias("keys"), F.sum("reserved").alias("reserved"))
        .groupBy("group")
        .agg(
            sort_array(collect_list(struct("cell", "reserved", "keys"))).alias("cells")
        )
        .select(
            inline_outer(array(aggregate(transform("cells", with_room), empty, step)))
        )
    )


def _placement_struct(key: Column, slot: Column) -> Column:
    return struct(key.alias("key"), slot.alias("slot"))
