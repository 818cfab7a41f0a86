"""Resample sources to target mixture weights using pivotal sampling (dependent rounding).

A source with a sampling rate of 1.4 emits each document once, plus an extra copy with probability 0.4. Independent
draws would miss the target due to sampling variance. Instead, documents are processed in pairs, and probability mass
is transferred between the two until one is selected or rejected (Deville and Tillé, 1998, with mass measured in words).
The undecided document is paired with the next one, and the one remaining in each group moves up a reduction tree.
Every document's inclusion probability is preserved, and every source ends within one document of its target.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybreak.functions.values import bind_once, make_struct
from daybreak.llm.columns import (
    row_key,
    unused_column_name,
    uniform,
    with_struct_fields,
    split_words,
)
from daybreak.operators.partitioning import lookup_join
from daybreak.sources.storage import TempTableStore, materialize

# Size assigned to documents without words, so that they are also sampled at their source's rate.
MIN_SIZE_WORDS = 2.0**-10


def mix(docs: DataFrame, weights: DataFrame, **options: float) -> DataFrame:
    """Return the mixed corpus: each row of `docs`, unchanged, repeated as many times as `with_copy_counts` assigns."""
    key_col = unused_column_name(docs, "key")
    copies_col = unused_column_name(docs, "copies")
    copy_counts = _compute_copy_counts(docs, weights, **options).select(
        F.col("key").alias(key_col), F.col("copies").alias(copies_col)
    )
    sampled = docs.withColumn(key_col, row_key("source", "text")).join(
        copy_counts.filter(F.col(copies_col) > 0), key_col
    )
    return sampled.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(key_col, copies_col)


def with_copy_counts(
    docs: DataFrame, weights: DataFrame, **options: float
) -> DataFrame:
    """Add each document's `size` in words, its source's `source_size` and `target`, and its number of `copies`.

    `weights` has columns `source` and `weight`. A budget of `scale` (default 1) times the corpus word count is
    allocated to the sources by weight. Each source is capped at `max_repeats` (default 3) times its own word count, and
    the excess is redistributed among the others. The same `seed` (default 0) gives the same copies under any
    partitioning. Each node of the reduction tree combines about `fan_in` (default 128) documents.

    A null source is treated like any other, a source without a positive weight contributes nothing, and a null `doc_id`
    is allowed. Rows with the same id, source and text are sampled together, as one document of their combined size.
    """
    key_col = unused_column_name(docs, "key")
    result_col = unused_column_name(docs, "found")
    result_struct = F.struct("size", "source_size", "target", "copies")
    copy_counts = _compute_copy_counts(docs, weights, **options).select(
        F.col("key").alias(key_col), result_struct.alias(result_col)
    )
    joined = docs.withColumn(key_col, row_key("source", "text")).join(
        copy_counts, key_col
    )
    return with_struct_fields(joined, F.col(result_col)).drop(key_col, result_col)


def _compute_copy_counts(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    if scale < 0 or max_repeats < 1 or fan_in < 2:
        raise ValueError(
            "scale must be at least 0, max_repeats at least 1 and fan_in at least 2"
        )
    source_key = F.array(F.col("source").cast("string")).alias("pool")
    doc_sizes = docs.select(
        source_key,
        row_key("source", "text").alias("key"),
        F.size(split_words()).cast("long").alias("size"),
    )
    with TempTableStore(docs.sparkSession, "mixing") as temp_store:
        units = temp_store.keep(
            doc_sizes.groupBy("pool", "key", "size").agg(F.sum("size").alias("words"))
        )
        sources = units.groupBy("pool").agg(
            F.sum("words").alias("source_size"), F.count("*").alias("n_units")
        )
        weighted_sources = sources.join(
            weights.groupBy(source_key).agg(F.max("weight").alias("weight")),
            "pool",
            "left",
        )
        targets = temp_store.keep(_with_targets(weighted_sources, scale, max_repeats))
        rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        with_rates = lookup_join(units, targets, "pool", "key").withColumn("rate", rate)
        max_source_units = targets.agg(F.max("n_units")).first()[0] or 1
        rounded_up = _sample_fractional_copies(
            with_rates, max_source_units, seed, fan_in
        ).withColumn("extra", F.lit(1))
        copies = F.floor("rate") + F.coalesce("extra", F.lit(0))
        joined = with_rates.join(rounded_up, "key", "left")
        return materialize(
            joined.select(
                "key", "size", "source_size", "target", copies.alias("copies")
            ),
            "mix",
        )


def _with_targets(sources: DataFrame, scale: float, max_repeats: int) -> DataFrame:
    """Compute the `target` word count of each source (one row each) by water-filling.

    Every source is filled to a common level of words per unit of weight, or to its cap. Capping only the sources that
    saturate first gives a lower bound on that level, and the maximum of these bounds is exact.
    """
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * float(max_repeats)).otherwise(0.0)
    by_capacity = Window.orderBy(F.try_divide(cap, weight), "pool")
    all_rows = by_capacity.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_rows = by_capacity.rowsBetween(Window.unboundedPreceding, -1)
    remaining_words = F.sum("source_size").over(all_rows) * scale - F.coalesce(
        F.sum(cap).over(preceding_rows), F.lit(0.0)
    )
    remaining_weight = F.sum(weight).over(all_rows) - F.coalesce(
        F.sum(weight).over(preceding_rows), F.lit(0.0)
    )
    with_levels = sources.withColumn(
        "level", F.try_divide(remaining_words, remaining_weight)
    )
    target = F.least(cap, weight * F.max("level").over(all_rows))
    return with_levels.select("pool", "n_units", "source_size", target.alias("target"))


def _sample_fractional_copies(
    units: DataFrame, max_source_units: int, seed: int, fan_in: int
) -> DataFrame:
    """Return the `key` of each sampling unit whose fractional copy count is rounded up."""
    words = F.greatest(F.col("words").cast("double"), F.lit(MIN_SIZE_WORDS))
    undecided = units.filter(F.col("rate") % 1 > 0).select(
        "pool",
        F.pmod(F.xxhash64("key", F.lit(seed)), F.ceil(F.col("n_units") / fan_in)).alias(
            "node"
        ),
        make_struct(
            key=F.col("key"), words=words, mass=F.col("rate") % 1 * words
        ).alias("held"),
    )
    selected_by_level, level = [], 0
    while not level or fan_in**level < max_source_units:
        level += 1
        candidates = F.sort_array(
            F.collect_list(F.struct(F.xxhash64(F.lit(seed), "held.key"), "held"))
        )["held"]
        nodes = undecided.groupBy("pool", "node").agg(candidates.alias("entrants"))
        sampled = with_struct_fields(
            nodes,
            _pivotal_sample(F.col("entrants"), F.array(F.lit(seed), F.lit(level))),
        )
        selected_by_level.append(sampled.select(F.explode("chosen").alias("key")))
        undecided = sampled.select(
            "pool", F.floor(F.col("node") / fan_in).alias("node"), "held"
        )
    draw = uniform(F.array(F.lit(seed), F.lit(0)), "held.key")
    selected = undecided.filter(draw * F.col("held.words") < F.col("held.mass")).select(
        "held.key"
    )
    for keys in selected_by_level:
        selected = selected.union(keys)
    return selected


def _pivotal_sample(candidates: Column, seed: Column) -> Column:
    """Run sequential pivotal sampling over the units of one tree node.

    Returns a struct of the selected keys (`chosen`) and the one undecided unit with its remaining mass (`held`).
    """

    def pivot_step(acc: Column, candidate: Column) -> Column:
        pivot = acc["held"]
        total_mass = acc["held"]["mass"] + candidate["mass"]
        max_mass = F.least(pivot["words"], total_mass)
        min_mass = F.greatest(total_mass - candidate["words"], F.lit(0.0))
        pivot_receives = (
            uniform(seed, candidate["key"]) * (max_mass - min_mass)
            < pivot["mass"] - min_mass
        )

        def transfer_mass(pair: Column) -> Column:
            receiver, donor = pair[0], pair[1]
            receiver_selected = make_struct(
                held=donor.withField("mass", total_mass - receiver["words"]),
                chosen=F.array_append(acc["chosen"], receiver["key"]),
            )
            donor_rejected = make_struct(
                held=receiver.withField("mass", total_mass), chosen=acc["chosen"]
            )
            return F.when(total_mass >= receiver["words"], receiver_selected).otherwise(
                donor_rejected
            )

        return bind_once(
            F.when(pivot_receives, F.array(pivot, candidate)).otherwise(
                F.array(candidate, pivot)
            ),
            transfer_mass,
        )

    initial_state = make_struct(
        held=candidates[0], chosen=F.slice(candidates["key"], 1, 0)
    )
    return F.aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial_state, pivot_step
    )
