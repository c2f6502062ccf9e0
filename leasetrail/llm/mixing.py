"""Interleave sources in target proportions with Pfair scheduling (Baruah et al., "Proportionate Progress", 1996).

Each source is shuffled and split into blocks. For a source with weight w, block j (zero-based) is released at slot
floor(j / w) and is due before slot ceil((j + 1) / w). Each slot is assigned the released block with the earliest
deadline. After any t slots, the number of blocks scheduled for a source differs from w * t by less than one.

Weights are exact fractions. Scheduling windows and slots are computed in Spark using only built-in functions. The
schedule repeats once every source has received its integer share of slots, so at most one period is computed.

The unit of scheduling is a `lane`: either a single source or a large group of equally weighted sources served
round-robin. Each block of a lane (a `turn`) falls within its source's own window, so the per-source bound still holds.
A period of P slots has at most sqrt(128 * P) lanes.
"""

import json
from collections.abc import Mapping
from fractions import Fraction
from math import ceil, gcd, lcm
from types import EllipsisType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    from_json,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    try_multiply,
    when,
    xxhash64,
    zeroifnull,
)

from leasetrail.llm.earliest_deadline import schedule_earliest_deadline_first
from leasetrail.llm.frames import row_hash
from leasetrail.session import materialize, get_shuffle_partitions
from leasetrail.toolkit.keyed import join_lookup, stack
from leasetrail.toolkit.ordered import with_preceding_sum

# Documents per block in the damped mixture, independent of corpus size.
BLOCK_SIZE = 4

# Sentinel weights key for all unlisted sources, which are shuffled together as one source.
OTHER_SOURCES = ...

# Sources with the same weight are grouped into one lane when their count exceeds this threshold.
_LANE_GROUPING_THRESHOLD = 64

# Rank each source within 2^12 hash bands so that even the largest source does not cause task skew.
_BAND_BITS = 12

_NEGLIGIBLE_SHARE = 2**-15
_TURNS_PER_ROW = 2**14
_MAX_SAFE_INTEGER = 2**62

Weights = Mapping[str | None | EllipsisType, float] | DataFrame


def schedule_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = 1,
    size: Column | None = None,
    content_hash: Column | None = None,
) -> DataFrame:
    """Return every row of `docs` with its position in the mixture schedule.

    `weights` is either a mapping from source to weight or a DataFrame with `source` and integer `weight` columns. A
    block holds `block_size` documents, or `block_size` units of `size` (e.g. a token count) if given. In that case a
    document belongs to the block it starts in and has a minimum size of 1. These columns are added or overwritten:

    - `weight`: the source's fraction of the total weight.
    - `source_offset`: the total size of the preceding rows in the source. Rows are ordered by a hash of `doc_id`.
    - `block`, `release`, `deadline`, `slot`: the row's block, its scheduling window and its assigned slot. Deadline
      ties are broken by source name. Slots beyond the total number of blocks in the corpus may be null.
    - `selected`: whether the slot precedes the end of the mixture, which is the first slot whose source is exhausted.

    A null source is treated as a regular source with the key None. If `OTHER_SOURCES` has a weight, all unlisted
    sources are treated as one. Sources without a positive weight are never selected, and their other added columns are
    null. Weights for sources with no rows are ignored. Duplicate rows and rows with duplicate or null ids are treated
    as separate documents and ordered by a hash of all columns; pass `content_hash` to supply that hash if large columns
    were dropped from `docs`. Texts of any length pass through unchanged, and empty input produces empty output.
    """
    source_name, shares = _resolve_source_shares(docs, weights)
    content_hash = (row_hash(docs) if content_hash is None else content_hash).alias(
        "content"
    )
    shuffle_key = (
        when(isnull("doc_id"), content_hash)
        .otherwise(xxhash64(lit("mix"), "doc_id"))
        .alias("shuffled")
    )
    keys = (
        source_name,
        shiftright(shuffle_key, 64 - _BAND_BITS),
        struct(shuffle_key, content_hash),
    )
    rows = docs.select(*keys, _size(size), struct("*")).toDF(
        "name", "band", "order", "size", "row"
    )
    bands = materialize(rows.groupBy("name", "band").agg(F.sum("size").alias("size")))
    block_counts = bands.groupBy("name").agg(
        _num_blocks(F.sum("size"), block_size).alias("blocks")
    )
    sources = materialize(
        _assign_lanes(
            materialize(block_counts.join(shares, "name").filter("share > 0"))
        )
    )
    period, total_blocks = sources.agg(
        coalesce(F.sum("share"), lit(1)), zeroifnull(F.sum("blocks"))
    ).first()
    lane_schedule = materialize(
        _schedule_turns(sources, period, min(period, total_blocks + 1))
    )

    def with_slot(blocks: DataFrame) -> DataFrame:
        lane_index = col("block") * col("members") + col("member")
        period_index = call_function("div", lane_index, col("lane_share"))
        turn = lane_index % col("lane_share")
        joined = blocks.withColumn("turn", turn).join(
            lane_schedule, ["lane", "turn"], "left"
        )
        return joined.withColumn(
            "slot", try_multiply(period_index, lit(period)) + col("slot")
        )

    end_slot = (
        with_slot(sources.withColumn("block", col("blocks")))
        .agg(F.min("slot"))
        .first()[0]
    )
    band_offsets = join_lookup(
        bands.select(
            "name", "band", _preceding_size_sum(["name"], "band").alias("start")
        ),
        sources,
        ["name"],
    )
    offset = when(
        isnotnull("share"),
        col("start") + _preceding_size_sum(["name", "band"], "order"),
    )
    rows = rows.join(band_offsets, ["name", "band"]).withColumn("offset", offset)
    release, deadline = _scheduling_window(col("block"), col("share"), period)
    added_cols = {
        "weight": col("share") / period,
        "source_offset": col("offset"),
        "block": col("block"),
        "release": release,
        "deadline": deadline,
        "slot": col("slot"),
        "selected": coalesce(col("slot") < end_slot, lit(False)),
    }
    input_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    scheduled = with_slot(rows.withColumn("block", expr(f"offset div {block_size}")))
    return scheduled.select(
        *input_cols, *(column.alias(name) for name, column in added_cols.items())
    )


def mix_sources(
    docs: DataFrame, weights: Weights, block_size: int = 1, size: Column | None = None
) -> DataFrame:
    """Return the rows selected by `schedule_sources`, unchanged and in schedule order.

    When written to files, the order is preserved by file name and row position. Only the keys are scheduled, so full
    rows are shuffled twice regardless of data size: once to attach their positions and once to sort.
    """
    packed = docs.select(
        "doc_id", "source", _size(size).alias("size"), struct("*").alias("whole")
    )
    rows = packed.select("*", row_hash(packed).alias("content"))
    keys = rows.drop("whole")
    scheduled = schedule_sources(keys, weights, block_size, col("size"), col("content"))
    positions = scheduled.filter("selected").select(
        *keys.columns, struct("slot", "source_offset").alias("place")
    )
    return (
        _attach_positions(rows, positions)
        .orderBy("place.slot", "place.source_offset")
        .select("whole.*")
    )


def compute_damped_weights(
    docs: DataFrame, block_size: int = 1, size: Column | None = None, power: float = 0.5
) -> DataFrame:
    """Compute a `weight` per `source` that downsamples large sources and never requires repeating a document.

    Supports any number of sources. A source at or below the mean size is weighted by its block count. A source x times
    the mean size gets x ** `power` times the mean. Sources smaller than `_NEGLIGIBLE_SHARE` of the corpus are excluded
    from the mean so that a long tail does not dominate it.
    """
    totals = materialize(docs.groupBy("source").agg(F.sum(_size(size)).alias("total")))
    blocks = _num_blocks(col("total"), block_size)
    corpus_size = totals.agg(zeroifnull(F.sum("total"))).first()[0]
    significant_blocks = when(col("total") >= corpus_size * _NEGLIGIBLE_SHARE, blocks)
    mean = totals.agg(coalesce(avg(significant_blocks), avg(blocks), lit(1))).first()[0]
    return totals.select(
        "source",
        least(blocks, F.ceil(F.pow(blocks / mean, power) * mean)).alias("weight"),
    )


def to_integer_weights(weights: Mapping) -> dict:
    """Scale the positive weights to the smallest integers with the same proportions.

    If the integers would sum to more than 2^62, they are scaled down and rounded up, with an error of less than one
    block per 10^18 slots.
    """
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in weights.items() if weight
    }
    if any(weight < 0 for weight in exact_weights.values()):
        raise ValueError("Weights must not be negative.")
    unit = Fraction(
        gcd(*(w.numerator for w in exact_weights.values())),
        lcm(*(w.denominator for w in exact_weights.values())),
    )
    unit = max(unit, Fraction(sum(exact_weights.values()), _MAX_SAFE_INTEGER))
    return {source: ceil(weight / unit) for source, weight in exact_weights.items()}


def _size(size: Column | None) -> Column:
    return (lit(1) if size is None else greatest(size, lit(1))).cast("long")


def _num_blocks(total: Column, block_size: int) -> Column:
    if block_size < 1:
        raise ValueError("block_size must be 1 at least.")
    return call_function("div", total + (block_size - 1), lit(block_size))


def _preceding_size_sum(partition_cols: list[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum("size").over(window))


def _attach_positions(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Match rows to their positions in a single shuffle, returning `whole` and `place` for the matched rows.

    Keys are not unique, so the n-th row for a key gets the n-th position. Joining on the row number would shuffle the
    rows twice, once for numbering and once for the join. A union lets both steps use the same partitioning.
    """
    key_cols = ["doc_id", "source", "stand_in"]
    helper_cols = {
        "stand_in": when(isnull("doc_id"), col("content")),
        "is_place": isnotnull("place"),
    }
    return (
        stack(rows, positions)
        .withColumns(helper_cols)
        .repartition(*key_cols)
        .withColumn(
            "number",
            row_number().over(
                Window.partitionBy(*key_cols, "is_place").orderBy("content")
            ),
        )
        .withColumn(
            "place", F.max("place").over(Window.partitionBy(*key_cols, "number"))
        )
        .filter(~col("is_place") & isnotnull("place"))
        .select("whole", "place")
    )


def _resolve_source_shares(
    docs: DataFrame, weights: Weights
) -> tuple[Column, DataFrame]:
    """Return an expression for each row's scheduling name and a DataFrame with the integer `share` per `name`.

    The null source sorts first and `OTHER_SOURCES` sorts last.
    """
    name = coalesce(concat(lit("s"), col("source").cast("string")), lit("n"))
    if isinstance(weights, DataFrame):
        if dict(weights.dtypes)["weight"] not in ("int", "bigint"):
            raise ValueError("Weights in a table must be whole numbers.")
        return name, weights.groupBy(name.alias("name")).agg(
            F.sum("weight").alias("share")
        )
    names = {
        source: {None: "n", OTHER_SOURCES: "z"}.get(source, f"s{source}")
        for source in weights
    }
    shares_json = json.dumps(
        [
            {"name": names[source], "share": share}
            for source, share in to_integer_weights(weights).items()
        ]
    )
    shares = inline(
        from_json(lit(shares_json), "array<struct<name:string,share:bigint>>")
    )
    name = when(name.isin(list(names.values())), name).otherwise("z")
    return name, docs.sparkSession.range(0, 1, 1, 1).select(shares)


def _assign_lanes(sources: DataFrame) -> DataFrame:
    """Add each source's `lane`, the lane's `members` count and `lane_share`, and the source's `member` index."""
    share_groups = sources.groupBy("share").agg(
        count("*").alias("members"), F.min("name").alias("lane")
    )
    band = shiftright(xxhash64("name"), 64 - _BAND_BITS)
    ranked = with_preceding_sum(
        sources.withColumn("one", lit(1)), "member", "one", ["share"], col("name"), band
    )
    num_members = coalesce("members", lit(1))
    return join_lookup(
        ranked,
        share_groups.filter(col("members") > _LANE_GROUPING_THRESHOLD),
        ["share"],
    ).select(
        *sources.columns,
        coalesce("lane", "name").alias("lane"),
        num_members.alias("members"),
        (num_members * col("share")).alias("lane_share"),
        (col("member") % num_members).alias("member"),
    )


def _schedule_turns(sources: DataFrame, period: int, num_slots: int) -> DataFrame:
    """Return `lane`, `turn` and `slot` for the blocks scheduled in the first `num_slots` slots."""
    lanes = sources.filter("member = 0").select("lane", "lane_share")
    num_lanes = lanes.count() or 1
    share = col("lane_share")
    num_released = _mul_div(share, num_slots, lit(period), round_up=True)
    chunk_starts = sequence(lit(0), num_released - 1, lit(_TURNS_PER_ROW))
    chunk_end = col("first") + _TURNS_PER_ROW
    release, deadline = _scheduling_window(col("turn"), share, period)
    blocks = materialize(
        lanes.withColumn("rank", row_number().over(Window.orderBy("lane")) - 1)
        .withColumn("first", explode(chunk_starts))
        .repartition(get_shuffle_partitions(sources.sparkSession), "rank", "first")
        .withColumn(
            "turn", explode(sequence("first", least(chunk_end, num_released) - 1))
        )
        .withColumns({"release": release, "deadline": deadline})
        .withColumn(
            "key",
            least("deadline", lit(_MAX_SAFE_INTEGER // num_lanes)) * num_lanes
            + col("rank"),
        )
        .select("lane", "turn", "release", "deadline", "key")
    )
    return blocks.join(
        schedule_earliest_deadline_first(blocks, num_slots), "key"
    ).select("lane", "turn", "slot")


def _scheduling_window(
    block: Column, share: Column, period: int
) -> tuple[Column, Column]:
    """Return the release and deadline slots of a block whose source gets `share` of every `period` slots."""
    return _mul_div(block, period, share), _mul_div(
        block + 1, period, share, round_up=True
    )


def _mul_div(
    value: Column, factor: int, divisor: Column, round_up: bool = False
) -> Column:
    """Compute `value` * `factor` / `divisor` with exact integer arithmetic, or null if the result exceeds 2^62."""
    product = value.cast("decimal(19,0)") * lit(factor).cast("decimal(19,0)")
    quotient = call_function(
        "div", product + (divisor - 1) if round_up else product, divisor
    )
    return when(value / divisor * factor <= float(_MAX_SAFE_INTEGER), quotient)
