"""Mix data sources to target weights using capped water-filling.

A word budget is allocated to sources by weight, with each source capped at a maximum number of epochs. The
excess from capped sources is redistributed to the others by weight until no source exceeds its cap.

Each target is met by repeating all of the source's documents for a whole number of epochs, then sampling the
remainder. Documents are sampled in order of a seeded hash (the `lot` column), so results are deterministic
and each source is within half a document of its target.

Null text has zero words, and a null source is treated as its own source. The hash covers doc_id and text, so
rows with the same or a null doc_id are sampled independently, except for duplicates, which are sampled as one
document. Sources with no words or no positive weight get no allocation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spintally.llm.frames import wrap_row
from spintally.llm.words import WORD
from spintally.operators.joins import broadcast_join_if_small
from spintally.operators.ranking import with_group_rank
from spintally.sources.scratch import materialize

# Word counts are summed into 2 ** _SLICE_BITS hash buckets per source, so only the cutoff bucket's rows need sorting.
_SLICE_BITS = 12


@dataclass(frozen=True)
class MixPlan:
    """Per-document word counts, plus the target size and sampling cutoff for each source."""

    sizes: DataFrame
    sources: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return doc_id, size, source_size, target (of the source), taken (in words), repetitions and source per row."""
        return self._with_repetitions(self.sizes).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * repetitions AS taken",
            "repetitions",
            "origin.source",
        )

    def repeat(self, docs: DataFrame) -> DataFrame:
        """Repeat each row as planned, adding or replacing a 1-based `repetition` column."""
        planned_docs = self._with_repetitions(
            wrap_row(
                docs.drop("repetition"), _null_safe_source(), _sampling_hash(self.seed)
            )
        )
        repetition_col = F.explode(F.sequence(F.lit(1), "repetitions")).alias(
            "repetition"
        )
        return planned_docs.filter("repetitions > 0").select("row.*", repetition_col)

    def _with_repetitions(self, df: DataFrame) -> DataFrame:
        is_sampled = "lot < last_lot OR lot = last_lot AND takes_last"
        joined = broadcast_join_if_small(df, self.sources, ["origin"])
        return joined.withColumn(
            "repetitions", F.expr(f"whole_epochs + IF({is_sampled}, 1, 0)")
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget` times the word count of `docs` (doc_id, text, source) using `weights` (source, weight).

    Multiple weights for the same source are summed.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("budget and max_epochs must not be negative")
    word_count = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sizes = materialize(
        docs.select(
            "doc_id",
            _null_safe_source(),
            _sampling_hash(seed),
            word_count.alias("size"),
        ),
        "sizes",
    )
    source_sizes = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(_null_safe_source()).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    weighted = source_sizes.join(source_weights, "origin", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )
    sources = materialize(weighted, "sources")
    level = _solve_water_filling(sources, budget, max_epochs)
    targets = (
        sources.withColumn(
            "target",
            F.least(F.col("weight") * level, F.col("source_size") * float(max_epochs)),
        )
        .withColumn(
            "whole_epochs",
            F.floor(F.col("target") / F.greatest("source_size", F.lit(1))),
        )
        .withColumn(
            "rest", F.col("target") - F.col("whole_epochs") * F.col("source_size")
        )
    )
    source_plan = targets.drop("weight", "rest").join(
        _find_sampling_cutoffs(sizes, targets), "origin", "left"
    )
    return MixPlan(sizes, materialize(source_plan, "mix"), seed)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight) rows by repeating `cycle` over the sources in ascending order, nulls last."""
    ranked_sources = with_group_rank(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")], "place"
    )
    return ranked_sources.select(
        "source", F.lit(list(cycle))[(F.col("place") - 1) % len(cycle)].alias("weight")
    )


def _null_safe_source() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct("source").alias("origin")


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot")


def _solve_water_filling(sources: DataFrame, budget: float, max_epochs: float) -> float:
    """Return the level in words per unit of weight. Each iteration caps more sources and raises it for the rest."""
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * level >= F.col("source_size") * float(max_epochs)
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return level
        level = max(
            level, (budget * total_size - max_epochs * capped_size) / uncapped_weight
        )
        prev_n_capped = n_capped


def _find_sampling_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the cutoff hash for each source with a partial epoch, and whether including it gets closer to the target."""
    bucketed = sizes.withColumn("slice", F.shiftright("lot", 64 - _SLICE_BITS))
    bucket_sizes = bucketed.groupBy("origin", "slice").agg(F.sum("size").alias("size"))
    remainders = targets.filter("rest > 0").select("origin", "rest")
    cutoff_buckets = _find_boundary_parts(
        bucket_sizes.join(remainders, "origin"), "slice"
    ).drop("size")
    candidates = broadcast_join_if_small(
        bucketed, materialize(cutoff_buckets, "slices"), ["origin", "slice"]
    )
    sizes_by_hash = candidates.groupBy("origin", "lot", "rest").agg(
        F.sum("size").alias("size")
    )
    return _find_boundary_parts(sizes_by_hash, "lot").selectExpr(
        "origin", "lot AS last_lot", "2 * rest >= size AS takes_last"
    )


def _find_boundary_parts(parts: DataFrame, order_col: str) -> DataFrame:
    """Return each source's first row whose cumulative size exceeds `rest`, subtracting preceding sizes from `rest`."""
    cumulative_size = F.sum("size").over(
        Window.partitionBy("origin").orderBy(order_col)
    )
    return parts.withColumn(
        "rest", F.col("rest") - (cumulative_size - F.col("size"))
    ).filter("rest >= 0 AND rest < size")
