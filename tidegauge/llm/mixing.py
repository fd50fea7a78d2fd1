"""Mix sources according to target weights that vary over the course of training, using only DataFrame functions.

A schedule assigns each source a piecewise linear weight curve with evenly spaced knots. The area under the curve
determines the source's target size, and the area up to a given time determines its cumulative demand in words.
Each source's documents are put in random order and concatenated, once per pass. Inverting the source's cumulative
demand at a document's midpoint gives the time at which it is scheduled. Its position is the cumulative demand of
all sources at that time, and a range sort by position gives the training order.

Documents are never split. A text that is null or has no words has size 0 and is never selected. A null source is
treated like any other source. Duplicate rows and rows with null ids count as separate documents. Ties are broken
by content, so results do not depend on partitioning or row order. Empty input produces empty output. Extra
columns only affect the random ordering, regardless of their names.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.balanced import look_up, prefix_scan
from tidegauge.llm.corpus import doc_id, wrap_rows, sanitized_text, word_count
from tidegauge.session import materialize

# A bulk source that decays, one that peaks midway, and one that ramps up at the end. Mean weights are 5, 2 and 1.
DEFAULT_WEIGHT_CURVES = ((6.5, 4.75, 4.0), (1.5, 2.5, 1.5), (0.25, 0.75, 2.25))


@dataclass(frozen=True)
class Budget:
    """The size of the mix relative to the corpus, and the maximum number of times a document may be used."""

    share: float = 1.5
    max_passes: int = 2
    seed: int = 0


DEFAULT_BUDGET = Budget()


def build_cyclic_schedule(
    docs: DataFrame, curves: Sequence[Sequence[float]] = DEFAULT_WEIGHT_CURVES
) -> DataFrame:
    """Build a (`source`, `weights`) schedule, assigning curves round-robin in source code point order, nulls last."""
    sources_df = materialize(docs.select(_source_column()).distinct())
    ranked_df = prefix_scan(
        sources_df, [], [F.asc_nulls_last("source")], before=(F.sum, F.lit(1))
    )
    curve_array = F.array(
        *[F.lit([float(weight) for weight in curve]) for curve in curves]
    )
    return ranked_df.select(
        "source", curve_array[F.zeroifnull("before") % len(curves)].alias("weights")
    )


def plan_mix(
    docs: DataFrame, schedule: DataFrame, budget: Budget = DEFAULT_BUDGET
) -> DataFrame:
    """Return one row per document: `doc_id`, `source`, `size`, `source_size`, `target`, `taken` and `positions`.

    The schedule must have one row per source. All curves must have the same length, with at least two weights and
    none negative. Sources missing from the schedule are not used. Sizes are in words.
    """
    return _build_plan(docs, schedule, budget).selectExpr(
        "key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "positions",
    )


def build_mix(
    docs: DataFrame, schedule: DataFrame, budget: Budget = DEFAULT_BUDGET
) -> DataFrame:
    """Return the rows selected by `plan_mix` with all their columns, once per use and in training order."""
    positions_df = materialize(
        _build_plan(docs, schedule, budget).select(
            "key", F.explode("positions").alias("position")
        )
    )
    keyed_df = wrap_rows(docs, key=_seeded_row_key(docs, budget.seed)).dropDuplicates(
        ["key"]
    )
    return keyed_df.join(positions_df, "key").orderBy("position", "key").select("row.*")


def index_stored_mix(df: DataFrame, output_col: str = "place") -> DataFrame:
    """Add a zero-based row index to a mix that has just been read back from files.

    Spark reads the largest files first, so the training order has to be recovered from the file names.
    """
    file_name = F.input_file_name()
    split_key = F.struct(
        F.length(file_name),
        file_name,
        F.input_file_block_start(),
        F.spark_partition_id(),
    )
    tagged_df = wrap_rows(df, piece=split_key, at=F.monotonically_increasing_id())
    splits_df = materialize(
        tagged_df.groupBy("piece").agg(
            F.count("*").alias("rows"), F.min("at").alias("first")
        )
    )
    splits_df = materialize(
        prefix_scan(splits_df, [], ["piece"], before=(F.sum, F.col("rows")))
    )
    indexed_row = F.col("row").withField(
        output_col, F.zeroifnull("before") + F.col("at") - F.col("first")
    )
    return (
        look_up(tagged_df, splits_df, "piece", F.col("at"))
        .select(indexed_row.alias("row"))
        .select("row.*")
    )


def _build_plan(docs: DataFrame, schedule: DataFrame, budget: Budget) -> DataFrame:
    size = word_count(sanitized_text()).alias("size")
    doc_sizes_df = materialize(
        docs.select(
            _seeded_row_key(docs, budget.seed).alias("key"), _source_column(), size
        )
    )
    sources_df = _compute_source_demands(doc_sizes_df, schedule, budget)
    offsets_df = prefix_scan(
        doc_sizes_df,
        ["source"],
        ["key.lot", "key.doc_id"],
        before=(F.sum, F.col("size")),
    )
    offsets_df = materialize(offsets_df.fillna(0, "before"))
    plan_df = look_up(
        _with_partial_pass_start(offsets_df, sources_df),
        sources_df,
        "source",
        F.col("key"),
    )

    by_knot = sources_df.select(F.posexplode(F.arrays_zip("rates", "demand"))).groupBy(
        "pos"
    )
    totals = sorted(
        by_knot.agg(
            _deterministic_sum(F.col("col.rates")),
            _deterministic_sum(F.col("col.demand")),
        ).collect()
    )
    total_rates, total_demand = (
        F.lit([row[col_idx] for row in totals] or [0.0]) for col_idx in (1, 2)
    )

    def compute_position(start: Column, pass_idx: Column) -> Column:
        midpoint = pass_idx * F.col("source_size") + start + F.col("size") / 2
        return _bind_once(
            _time_at_demand(midpoint),
            lambda time_point: _demand_at(time_point, total_rates, total_demand),
        )

    starts = F.array_compact(
        F.array_append(
            F.array_repeat("before", F.col("full_passes")), F.col("last_start")
        )
    )
    return plan_df.withColumn(
        "positions",
        F.when(F.col("size") > 0, F.transform(starts, compute_position)).otherwise(
            F.array()
        ),
    )


def _compute_source_demands(
    doc_sizes_df: DataFrame, schedule: DataFrame, budget: Budget
) -> DataFrame:
    """Compute each source's target, split it into `full_passes` and a remainder (`rest`), and scale its curve to it.

    The scaled curve is returned as the `rates` and cumulative `demand` at each knot.
    """
    source_sizes_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    curves_df = schedule.select(
        _source_column().alias("scheduled"), F.col("weights").cast("array<double>")
    )
    sources_df = source_sizes_df.join(
        curves_df, F.col("source").eqNullSafe(F.col("scheduled")), "left"
    )
    sources_df = materialize(
        sources_df.withColumn(
            "weight", F.zeroifnull(F.array_max(_cumulative_integral(F.col("weights"))))
        )
    )
    weight = F.col("weight")
    cap = F.col("source_size") * float(budget.max_passes)
    target = F.least(cap, weight * _words_per_weight(sources_df, cap, budget.share))
    rates = F.transform(
        "weights",
        lambda knot_weight: F.zeroifnull(F.try_divide(knot_weight * target, weight)),
    )
    scaled_df = sources_df.select(
        "source", "source_size", target.alias("target"), rates.alias("rates")
    )
    full_passes = F.zeroifnull(F.floor(F.try_divide("target", "source_size"))).cast(
        "int"
    )
    remainder = F.col("target") - full_passes * F.col("source_size")
    return scaled_df.withColumns(
        {
            "demand": _cumulative_integral(F.col("rates")),
            "full_passes": full_passes,
            "rest": remainder,
        }
    )


def _words_per_weight(sources_df: DataFrame, cap: Column, share: float) -> float:
    """Compute words per unit weight by water-filling, redistributing any excess until no source exceeds its cap."""
    level = 0.0
    while True:
        is_capped = cap <= level * F.col("weight")
        remaining_words = share * F.sum("source_size") - F.zeroifnull(
            F.sum(F.when(is_capped, cap))
        )
        next_level = sources_df.agg(
            F.try_divide(
                remaining_words, _deterministic_sum(F.when(~is_capped, F.col("weight")))
            )
        ).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _with_partial_pass_start(offsets_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Add `last_start`: each document's offset in its source's final partial pass, or null if it is not included.

    Documents are selected in order while they fit. The remaining gap, which is smaller than one document, is filled
    with the smallest unselected documents as long as that brings the source closer to its target.
    """
    size = F.col("size")
    remainder = F.col("rest")
    key = F.col("key")
    offsets_df = look_up(offsets_df, sources_df.select("source", "rest"), "source", key)
    fits = F.col("before") + size <= remainder
    cutoffs_df = materialize(
        offsets_df.filter(~fits).groupBy("source").agg(F.min("before").alias("filled"))
    )
    overflow_df = prefix_scan(
        offsets_df.filter(~fits), ["source"], ["size", "before"], smaller=(F.sum, size)
    )
    start = F.col("filled") + F.zeroifnull("smaller")
    fillers_df = look_up(overflow_df, cutoffs_df, "source", key).withColumn(
        "last_start", F.when(start + size / 2 < remainder, start)
    )
    within_budget_df = offsets_df.filter(fits).withColumn("last_start", F.col("before"))
    return within_budget_df.unionByName(fillers_df.drop("filled", "smaller")).drop(
        "rest"
    )


def _time_at_demand(n_words: Column) -> Column:
    """Return when the source's cumulative demand reaches `n_words`, as the preceding `knot` and the `time` since."""
    rates, demand = F.col("rates"), F.col("demand")

    def solve_segment(knot: Column) -> Column:
        rate = rates[knot]
        slope = rates[knot + 1] - rates[knot]
        remaining_words = n_words - demand[knot]
        # Solve rate * t + slope * t^2 / 2 = remaining_words, in a form that is also valid when the slope is zero.
        time = (
            2
            * remaining_words
            / (
                rate
                + F.sqrt(
                    F.greatest(rate * rate + 2 * slope * remaining_words, F.lit(0.0))
                )
            )
        )
        return F.struct(knot.alias("knot"), time.alias("time"))

    return _bind_once(
        F.least(F.size(F.filter(demand, lambda x: x < n_words)), F.size(demand) - 1)
        - 1,
        solve_segment,
    )


def _demand_at(time_point: Column, rates: Column, demand: Column) -> Column:
    knot, time = time_point.knot, time_point.time
    return demand[knot] + time * (
        rates[knot] + time * (rates[knot + 1] - rates[knot]) / 2
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Inside a lambda, Spark would otherwise re-evaluate it at each use."""
    return F.transform(F.array(value), func)[0]


def _cumulative_integral(curve: Column) -> Column:
    """Return the area under a curve up to each knot, using the trapezoidal rule."""

    def integrate_to_knot(height: Column, knot: Column) -> Column:
        return (
            F.aggregate(F.slice(curve, 1, knot + 1), F.lit(0.0), lambda acc, x: acc + x)
            - (curve[0] + height) / 2
        )

    return F.transform(curve, integrate_to_knot)


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so that the result is independent of row order and reruns are bit-identical."""
    return F.sum(value.cast("decimal(38, 18)")).cast("double")


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _seeded_row_key(docs: DataFrame, seed: int) -> Column:
    """Build a key from a seeded hash of all columns, used both to identify rows and to order them pseudorandomly."""
    string_cols = [
        F.col("`" + name.replace("`", "``") + "`").cast("string")
        for name in docs.columns
    ]
    return F.struct(
        F.xxhash64(F.lit(seed), *string_cols, *map(F.isnull, string_cols)).alias("lot"),
        doc_id(),
    )
