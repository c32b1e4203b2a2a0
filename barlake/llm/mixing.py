"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), without Python UDFs.

Among all sampling rates that meet each source's target word count, these minimise the relative
entropy to sampling every document once. They have the form ``min(max_copies, exp(tilt * size))``,
where a source's tilt is the dual variable of its constraint. Newton's method solves for all tilts
at once, with one aggregation per iteration, and the rates are then rounded to integer copy counts.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.frames import (
    broadcast_join_if_small,
    materialize_with_metric,
    null_to_empty,
)
from barlake.llm.texts import WHITE_SPACE
from barlake.operators.skew import OrderedGroups, running_sum, with_global_index
from barlake.session import materialize

# A source has converged once it is within this relative tolerance, or half a word, of its target.
_TOLERANCE = 1e-6
_NEWTON_STEPS = 100

# Number of documents on either side of the sampling cutoff whose rounding may be flipped.
_MARGIN = 256


class Corpus:
    """Documents and the sizes needed for mixing, computed in a single pass over the text.

    Size is the word count, or 0 for null text. A null source is treated as a separate source.
    Duplicate rows (same ``doc_id``, ``source`` and ``text``) all count and get the same copy count.
    """

    def __init__(self, docs: DataFrame):
        size = _word_count(null_to_empty("text")).alias("size")
        sized_df = docs.select(
            "doc_id", _source_key(), _row_key().alias("row_key"), size
        )
        self._docs = docs
        self._sized = materialize(
            sized_df.groupBy(*sized_df.columns).agg(F.count("*").alias("rows"))
        )
        by_size = self._sized.groupBy("source_key", "size")
        self._histogram = materialize(by_size.agg(F.sum(_words()).alias("words")))

    def weights_in_turn(self, weight_cycle: Sequence[float]) -> DataFrame:
        """Assign ``weight_cycle`` round-robin to the sources in code point order, nulls last."""
        sources_df = self._histogram.select("source_key.source").distinct()
        ranked_df = with_global_index(
            sources_df.withColumn("last", F.isnull("source")), ["last", "source"], "n"
        )
        weight = F.get(
            F.lit(list(map(float, weight_cycle))),
            ((F.col("n") - 1) % len(weight_cycle)).cast("int"),
        )
        return ranked_df.select("source", weight.alias("weight"))

    def mix(
        self, weights: DataFrame, share: float, max_copies: int, seed: int = 0
    ) -> DataFrame:
        """Compute each document's copy count for a mix of ``share`` times the corpus word count.

        ``weights`` has ``source`` and ``weight``; a source without a positive weight has target 0.
        Targets are capped at ``max_copies`` times the source size, and the excess is redistributed
        by weight. The sampled word count differs from a source's target by at most half its longest
        document (including duplicate rows), and usually by less than its shortest.

        Returns one row per input row, with ``doc_id``, ``source``, ``size``, ``source_size``,
        ``target``, ``rate``, ``copies`` (the rate rounded up or down), ``taken`` (in words) and
        ``row_key``. Documents with no words are unconstrained and keep one copy. The result is
        deterministic.
        """
        targets_df = _allocate_word_targets(self._histogram, weights, share, max_copies)
        tilts_df = _solve_tilts(self._histogram, targets_df, max_copies)
        joined_df = broadcast_join_if_small(
            self._sized, tilts_df, ["source_key"], "inner"
        )
        rounded_df = _round_rates(
            joined_df.withColumn("rate", _sampling_rate(max_copies)), seed
        )
        return rounded_df.withColumn(
            "repeat", F.explode(F.sequence(F.lit(1), "rows"))
        ).select(
            *(
                "doc_id",
                "source_key.source",
                "size",
                "source_size",
                "target",
                "rate",
                "copies",
            ),
            (F.col("copies") * F.col("size")).alias("taken"),
            "row_key",
        )

    def take(self, mix_df: DataFrame) -> DataFrame:
        """Replicate each document, with all its columns, by its copy count from :meth:`mix`."""
        resampled_df = (
            mix_df.filter(F.col("copies") != 1).select("row_key", "copies").distinct()
        )
        keyed_df = self._docs.select(
            F.struct("*").alias("row"), _row_key().alias("row_key")
        )
        copies = F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1)).cast("int"))
        joined_df = broadcast_join_if_small(keyed_df, resampled_df, ["row_key"], "left")
        return joined_df.select("row", F.explode(copies)).select("row.*")


def _word_count(text: Column) -> Column:
    """Count words from their separators, to avoid allocating a string per word."""
    irregular_whitespace = f"(?! [^{WHITE_SPACE}])[{WHITE_SPACE}]+"
    normalized = F.trim(F.regexp_replace(text, irregular_whitespace, " "))
    num_spaces = F.octet_length(normalized) - F.octet_length(
        F.replace(normalized, F.lit(" "))
    )
    return num_spaces + (F.octet_length(normalized) > 0).cast("long")


def _source_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("source_key")


def _row_key() -> Column:
    content_hash = F.xxhash64(F.isnull("source"), "source", F.isnull("text"), "text")
    return F.struct("doc_id", content_hash.alias("content"))


def _words() -> Column:
    return F.col("rows") * F.col("size")


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies))
    )
    return F.when(F.col("size") == 0, 1.0).otherwise(capped_rate)


def _allocate_word_targets(
    histogram: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Allocate targets by water-filling, redistributing the excess of capped sources by weight."""
    # Geometric mean of a source's document sizes, weighted by word count.
    typical_size = F.exp(
        F.try_divide(F.sum(F.col("words") * F.log("size")), F.sum("words"))
    )
    sizes_df = histogram.groupBy("source_key").agg(
        F.sum("words").alias("source_size"), F.round(typical_size).alias("typical_size")
    )
    weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted_df = sizes_df.join(
        weights.filter(F.col("weight") > 0), "source_key", "left"
    ).fillna(0)
    sources_df, total_words = materialize_with_metric(weighted_df, F.sum("source_size"))
    weight = F.col("weight")
    cap = max_copies * F.col("source_size")
    level = 0.0
    while True:
        is_capped = level * weight >= cap
        capped_words, uncapped_weight = sources_df.agg(
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            target = F.least(level * weight, cap.cast("double"))
            return sources_df.withColumn("target", target).drop("weight")
        level = next_level


def _solve_tilts(
    histogram: DataFrame, targets_df: DataFrame, max_copies: int
) -> DataFrame:
    """Add the ``tilt`` that minimises the dual, whose Hessian is diagonal as sources are disjoint.

    The gradient is the sampled word count minus the target. Its sign narrows a bracket around each
    tilt, and a Newton step that would leave the bracket falls back to bisection. The initial tilt
    is exact if all documents have the typical size; starting from 0 would converge slowly, because
    a few long documents keep the steps small.
    """
    tilt = F.col("tilt")
    target = F.col("target")
    source_size = F.col("source_size")
    boundary_tilt = F.when(target <= 0, -math.inf).when(
        target >= max_copies * source_size, math.inf
    )
    log_ratio = F.log(F.try_divide(target, source_size))
    state_df = targets_df.withColumns(
        {
            "tilt": boundary_tilt.otherwise(
                F.try_divide(log_ratio, F.col("typical_size"))
            ),
            "low": F.least(log_ratio, F.lit(0.0)),
            "high": F.lit(math.log(max_copies)),
        }
    ).drop("typical_size")
    rate = _sampling_rate(max_copies)
    residual = F.col("taken") - target
    slope = F.col("words") * rate * F.col("size")
    converged = F.abs(residual) <= F.greatest(_TOLERANCE * target, F.lit(0.5))
    low = F.when(residual < 0, tilt).otherwise(F.col("low"))
    high = F.when(residual > 0, tilt).otherwise(F.col("high"))
    newton_tilt = tilt - F.try_divide(residual, F.col("curvature"))
    next_tilt = F.when(converged, tilt).when(
        (low < newton_tilt) & (newton_tilt < high), newton_tilt
    )
    for _ in range(_NEWTON_STEPS):
        by_source = histogram.join(state_df, "source_key").groupBy(*state_df.columns)
        derivatives_df = by_source.agg(
            F.sum(F.col("words") * rate).alias("taken"),
            F.sum(F.when(rate < max_copies, slope)).alias("curvature"),
        )
        updated_df = derivatives_df.withColumns(
            {"tilt": next_tilt.otherwise((low + high) / 2), "low": low, "high": high}
        )
        updated_df, num_unconverged = materialize_with_metric(
            updated_df, F.count_if(~converged)
        )
        state_df = updated_df.select(*state_df.columns)
        if not num_unconverged:
            # Round to single precision to mask differences in summation order across tasks.
            return state_df.withColumn("tilt", tilt.cast("float").cast("double")).drop(
                "low", "high"
            )
    raise ArithmeticError(f"The rates did not converge in {_NEWTON_STEPS} steps")


def _round_rates(rates_df: DataFrame, seed: int) -> DataFrame:
    """Add ``copies``, using Pareto sampling (Rosén, 1997) to reach each source's word target.

    Every rate is first rounded down. Documents are then ranked in a random order that favours
    large fractional parts, and get one extra copy while the running total fits the target.
    Borderline documents near the cutoff are then flipped as needed to close the remaining gap.
    """
    base_copies = F.floor("rate")
    fraction = F.col("rate") - base_copies
    uniform = (
        F.shiftrightunsigned(F.xxhash64("row_key", F.lit(seed)), 12) + 0.5
    ) / 2.0**52
    pareto_key = F.try_divide(uniform * (1 - fraction), (1 - uniform) * fraction)
    ranked_df = rates_df.withColumns(
        {"turn": pareto_key, "extra": F.when(fraction > 0, _words())}
    )

    # Compute running sums over balanced range partitions, so a large source does not cause skew.
    ordered_groups = OrderedGroups(["source_key"], ["turn", "row_key"], "range")
    partitioned_df = ranked_df.repartitionByRange(
        *ordered_groups.keys, *ordered_groups.order
    )
    ranked_df = materialize(partitioned_df.withColumn("range", F.spark_partition_id()))
    shortfall = F.max("target") - F.sum(base_copies * _words())
    gaps_df = ranked_df.groupBy("source_key").agg(shortfall.alias("gap"))
    ranked_df = ordered_groups.before(
        ranked_df, ahead=running_sum(F.col("extra")), place=running_sum(F.lit(1))
    )
    fits = F.col("ahead") + F.col("extra") <= F.col("gap")
    ranked_df = broadcast_join_if_small(
        ranked_df, gaps_df, ["source_key"], "inner"
    ).withColumn("drawn", fits)
    ranked_df = materialize(ranked_df)

    adjusted_df = broadcast_join_if_small(
        ranked_df, _find_rounding_flips(ranked_df), ["source_key", "place"], "left"
    )
    rounded_up = F.col("drawn") != F.isnotnull("reversed")
    return adjusted_df.withColumn(
        "copies", F.when(rounded_up, base_copies + 1).otherwise(base_copies)
    )


def _find_rounding_flips(ranked_df: DataFrame) -> DataFrame:
    """Return the positions near each cutoff whose rounding is ``reversed`` to close the gap.

    Documents are visited longest first, and flipped only if the shorter ones cannot compensate.
    """
    candidates_df = ranked_df.filter(F.isnotnull("extra"))
    cutoffs_df = (
        candidates_df.filter(~F.col("drawn"))
        .groupBy("source_key")
        .agg(F.min("place").alias("end"))
    )
    joined_df = broadcast_join_if_small(
        candidates_df, cutoffs_df, ["source_key"], "inner"
    )
    near_cutoff = joined_df.filter(
        F.abs(F.col("place") - F.col("end")) <= _MARGIN
    ).groupBy("source_key")
    longest_first = F.sort_array(
        F.collect_list(F.struct("extra", "place", "drawn")), asc=False
    )

    def make_state(gap: Column, undecided: Column, positions: Column) -> Column:
        return F.struct(
            gap.alias("gap"), undecided.alias("undecided"), positions.alias("places")
        )

    def update_state(acc: Column, doc: Column) -> Column:
        remaining = acc.undecided - doc.extra
        keep_gap = acc.gap - F.when(doc.drawn, doc.extra).otherwise(0)
        flip_gap = acc.gap - F.when(doc.drawn, 0).otherwise(doc.extra)
        keep_error, flip_error = (
            F.greatest(-gap, gap - remaining) for gap in (keep_gap, flip_gap)
        )
        should_flip = keep_error > F.greatest(flip_error, F.lit(0))
        flipped_state = make_state(
            flip_gap, remaining, F.array_append(acc.places, doc.place)
        )
        return F.when(should_flip, flipped_state).otherwise(
            make_state(keep_gap, remaining, acc.places)
        )

    initial_gap = F.max(F.col("gap") - F.col("ahead"))
    initial_state = make_state(
        initial_gap, F.sum("extra"), F.array().cast("array<long>")
    )
    positions_df = near_cutoff.agg(
        F.aggregate(longest_first, initial_state, update_state).places.alias("places")
    )
    flips_df = positions_df.select("source_key", F.explode("places").alias("place"))
    return flips_df.withColumn("reversed", F.lit(True))
