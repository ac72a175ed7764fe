"""Mix data sources using weights that change over the course of training.

A source's schedule defines its weight at evenly spaced points from the start to the end of training, with linear
interpolation in between. The area under the schedule determines the source's word budget. The cumulative area gives
the number of words due by each point, and its inverse gives the training position of each document occurrence.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from cytoloom.llm.frames import stored
from cytoloom.llm.words import WORD_PATTERN
from cytoloom.workspace import parallelism

# One decreasing and two increasing schedules, with mean weights of 3, 1 and 2.
DEFAULT_SCHEDULES = ((4.5, 3.0, 1.5), (0.5, 1.0, 1.5), (1.0, 2.0, 3.0))


def measure_documents(
    docs: DataFrame, keep: Sequence[str] = ("*",), seed: int = 0
) -> DataFrame:
    """Return ``source``, word count ``size``, random sort key ``draw`` and a ``row`` struct of the ``keep`` columns."""
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    sort_key = xxhash64(lit(seed), "doc_id", "text")
    return docs.select(
        struct(*keep).alias("row"),
        "source",
        word_count.alias("size"),
        sort_key.alias("draw"),
    )


def assign_round_robin_schedules(
    docs: DataFrame, schedules: Sequence[Sequence[float]] = DEFAULT_SCHEDULES
) -> DataFrame:
    """Return ``source`` and ``weights``, assigning schedules round-robin to sources in code point order, nulls last."""
    sorted_sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    sources = stored(sorted_sources.withColumn("part", spark_partition_id()))
    partition_sizes = dict(sources.groupBy("part").count().collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=0,
        )
    )
    local_index = (
        row_number().over(Window.partitionBy("part").orderBy(asc_nulls_last("source")))
        - 1
    )
    schedule_index = ((lit(offsets)[col("part")] + local_index) % len(schedules)).cast(
        "int"
    )
    schedule_array = lit(
        [[float(weight) for weight in schedule] for schedule in schedules]
    )
    return sources.select("source", schedule_array[schedule_index].alias("weights"))


def plan_mix(
    measured_docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.5,
    max_epochs: int = 2,
    whole_documents: bool = False,
) -> DataFrame:
    """Add ``source_size``, ``target``, ``uses`` and ``taken`` to the output of :func:`measure_documents`.

    Allocate ``budget`` times the total word count across sources by mean weight. Each source is capped at
    ``max_epochs`` times its size, and the excess is redistributed. A source is read repeatedly in ``draw`` order until
    its target is met exactly, or to within half a document with ``whole_documents``. ``uses`` lists the ``position``
    (0 to 1) and ``words`` of each occurrence of a document, and ``taken`` is their total word count.

    Null is treated as a regular source, and a source with no schedule gets no words. Null or blank text has size 0
    and no uses; very long text is counted in full. Duplicate rows count separately, each with its own ``draw``. The
    result is independent of input partitioning and is empty for empty input. Negative weights or multiple
    schedules for one source raise ``ValueError``.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "The budget must not be negative, and max_epochs must be at least 1."
        )
    # Bucket rows by range of `draw` (the `lane` column) to spread a large source's cumulative sum over many tasks.
    bucket = shiftright(
        "draw", 62 - parallelism(measured_docs.sparkSession).bit_length()
    )
    bucketed = _redraw_duplicates(measured_docs).withColumns(
        {"origin": struct("source"), "lane": bucket}
    )
    bucket_sizes = stored(
        bucketed.groupBy("origin", "lane").agg(F.sum("size").alias("lane_size"))
    )
    bucket_offset = _exclusive_cumsum("lane_size", ["origin"], ["lane"]).alias(
        "lane_start"
    )
    targets = _compute_source_targets(bucket_sizes, schedules, budget, max_epochs)
    with_offsets = bucketed.join(
        stored(
            bucket_sizes.select("origin", "lane", bucket_offset).join(targets, "origin")
        ),
        ["origin", "lane"],
    )
    with_offsets = with_offsets.withColumn(
        "start",
        col("lane_start")
        + _exclusive_cumsum("size", ["origin", "lane"], ["draw", "size"]),
    )

    def build_occurrence(epoch: Column) -> Column:
        start = col("start") + epoch * col("source_size")
        size = col("size")
        remaining = F.round("target").cast("long") - start
        n_words = (
            when(2 * remaining >= size, size).otherwise(0)
            if whole_documents
            else least(remaining, size)
        )
        position = when(
            n_words > 0,
            _schedule_position(least((start + n_words / 2) / col("target"), lit(1.0))),
        )
        return struct(position.alias("position"), n_words.alias("words"))

    occurrences = F.filter(
        transform(sequence(lit(0), lit(max_epochs - 1)), build_occurrence),
        lambda x: x["words"] > 0,
    )
    mix_plan = with_offsets.select(
        *measured_docs.columns, "source_size", "target", occurrences.alias("uses")
    )
    return mix_plan.withColumn(
        "taken", expr("aggregate(uses, 0L, (total, one) -> total + one.words)")
    )


def build_training_order(mix_plan: DataFrame) -> DataFrame:
    """Return ``position``, ``words`` and ``row`` per document occurrence, range-partitioned and sorted by position."""
    occurrences = mix_plan.select(inline("uses"), "row", "draw")
    return occurrences.orderBy("position", "draw").drop("draw")


def mix_documents(
    docs: DataFrame, schedules: DataFrame, budget: float = 1.5, max_epochs: int = 2
) -> DataFrame:
    """Return whole rows of ``docs`` in training order, once per occurrence in the mix."""
    mix_plan = plan_mix(
        measure_documents(docs), schedules, budget, max_epochs, whole_documents=True
    )
    return build_training_order(mix_plan).select("row.*")


def _redraw_duplicates(measured_docs: DataFrame) -> DataFrame:
    """Give each duplicate row its own ``draw``, so duplicates neither skew a bucket nor cluster in training order.

    Duplicates are numbered within their partition; only the per-partition counts are shuffled to a single task.
    """
    hashed = measured_docs.withColumn("identity", xxhash64("draw", "source"))
    duplicate_keys = stored(
        hashed.groupBy("identity").count().filter("count > 1").select("identity")
    )
    if duplicate_keys.isEmpty():
        return measured_docs
    group_cols = ["identity", "part"]
    duplicates = stored(
        hashed.join(duplicate_keys, "identity", "left_semi").withColumn(
            "part", spark_partition_id()
        )
    )
    offsets = stored(
        duplicates.groupBy(*group_cols)
        .count()
        .select(
            *group_cols,
            _exclusive_cumsum("count", group_cols[:1], group_cols[1:]).alias("before")
        )
    )
    duplicate_index = col("before") + row_number().over(
        Window.partitionBy(*group_cols).orderBy("size")
    )
    rehashed = (
        duplicates.join(offsets, group_cols)
        .withColumn("draw", xxhash64("identity", duplicate_index))
        .select(measured_docs.columns)
    )
    return (
        hashed.join(duplicate_keys, "identity", "left_anti")
        .select(measured_docs.columns)
        .union(stored(rehashed))
    )


def _compute_source_targets(
    bucket_sizes: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return each source's size, target word count, schedule ``weights`` and cumulative ``areas`` under the schedule."""
    source_sizes = bucket_sizes.groupBy("origin").agg(
        F.sum("lane_size").alias("source_size")
    )
    source_schedules = schedules.groupBy(struct("source").alias("origin")).agg(
        first("weights").cast("array<double>").alias("weights"),
        count("*").alias("n_schedules"),
    )
    padded_weights_sql = (
        "IF(size(weights) > 1, weights, array_repeat(coalesce(get(weights, 0), 0D), 2))"
    )
    cumulative_areas_sql = """aggregate(sequence(1, size(weights) - 1), array(0D),
        (areas, i) -> array_append(areas, areas[i - 1] + (weights[i - 1] + weights[i]) / 2))"""
    sources = stored(
        source_sizes.join(source_schedules, "origin", "left")
        .withColumn("weights", expr(padded_weights_sql))
        .withColumn("areas", expr(cumulative_areas_sql))
        .withColumn("weight", expr("element_at(areas, -1) / (size(areas) - 1)"))
        .withColumn("cap", col("source_size") * max_epochs)
    )
    is_invalid = expr(
        "n_schedules > 1 OR exists(weights, weight -> weight IS NULL OR isnan(weight) OR weight < 0)"
    )
    total_words, n_invalid = sources.agg(
        F.sum("source_size"), count_if(is_invalid)
    ).first()
    if n_invalid:
        raise ValueError(
            "A source needs one schedule, whose weights are numbers and not negative."
        )
    target = least(
        col("cap").cast("double"),
        col("weight")
        * _solve_water_filling_level(sources, budget * (total_words or 0)),
    )
    return sources.select(
        "origin", "source_size", target.alias("target"), "weights", "areas"
    )


def _solve_water_filling_level(sources: DataFrame, word_budget: float) -> float:
    """Solve for the words per unit of weight at which the capped source allocations sum to ``word_budget``."""
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = col("cap") <= col("weight") * level
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, col("cap"))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return level
        level = max(level, (word_budget - (capped_words or 0)) / uncapped_weight)
        prev_n_capped = n_capped


def _schedule_position(fraction: Column) -> Column:
    """Return the training position, from 0 to 1, at which a source's schedule has consumed ``fraction`` of its words."""
    weights, areas = col("weights"), col("areas")
    target_area = fraction * element_at(areas, -1)
    segment = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    remaining_area = target_area - areas[segment]
    weight = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    # Solve weight * x + slope * x^2 / 2 = remaining_area, in a form that is also valid when the slope is zero.
    segment_offset = (
        2
        * remaining_area
        / (
            weight
            + sqrt(greatest(weight * weight + 2 * slope * remaining_area, lit(0.0)))
        )
    )
    return (segment + least(segment_offset, lit(1.0))) / (F.size(areas) - 1)


def _exclusive_cumsum(
    column: str, partition_cols: list[str], order_cols: list[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(column).over(window) - col(column)
