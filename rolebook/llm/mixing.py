"""Mix sources to target weights using capped water-filling and seeded resampling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from rolebook.llm.columns import uniform_draw
from rolebook.operators.ordered import OrderedGroups, sum_before
from rolebook.operators.skew import skew_join
from rolebook.workspace import materialize


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    sources = docs.selectExpr(
        "0 AS everything", "source IS NULL AS unnamed", "source"
    ).distinct()
    sources = materialize(sources, "sources")
    ranked = OrderedGroups(sources, ["everything"], ["unnamed", "source"]).scan(
        sources, rank=sum_before(lit(1))
    )
    return ranked.select(
        "source",
        get(lit(list(pattern)), (ranked["rank"] % len(pattern)).cast("int")).alias(
            "weight"
        ),
    )


@dataclass(frozen=True)
class Mix:
    """A sampling plan that sets how many copies of each document go into a training mix.

    Each source is repeated for as many full epochs as fit in its target. The remainder is filled with its documents in
    seeded random order, stopping where the total is closest to the target. A source therefore misses its target by at
    most half a document, counting duplicate rows as one document. No row gets more than ``ceil(max_epochs)`` copies.

    Null is a valid source, a null text has size 0, and sources with no positive weight or zero total size are excluded.
    Every row counts, even with a null id; rows with the same id and text are sampled together. Texts are never
    truncated. Other columns are ignored, and empty input gives an empty mix. The result does not depend on
    partitioning.
    """

    sizes: DataFrame
    sources: DataFrame
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        budget_share: float,
        max_epochs: float,
        seed: int = 0,
        size: Column | None = None,
    ) -> "Mix":
        """Allocate ``budget_share`` times the size of ``docs`` (doc_id, text, source) by ``weights`` (source, weight).

        ``size`` is the document size expression and defaults to the word count. If the caps sum to less than the
        budget, every source is limited to its cap.
        """
        if budget_share < 0 or max_epochs <= 0:
            raise ValueError(
                "budget_share must not be negative, and max_epochs must be positive"
            )
        size = zeroifnull(word_count() if size is None else size).cast("long")
        sizes = materialize(
            docs.select("doc_id", size.alias("size"), *_sampling_key(seed)),
            "document_sizes",
        )

        totals = sizes.groupBy("origin").agg(
            F.sum("size").alias("source_size"), count("*").alias("documents")
        )
        source_weights = weights.groupBy(struct("source").alias("origin")).agg(
            F.sum("weight").alias("weight")
        )
        sources = totals.join(source_weights, "origin", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
        sources = materialize(sources, "source_sizes")

        sources = sources.withColumn(
            "target", _water_fill_targets(sources, budget_share, max_epochs)
        )
        sources = sources.withColumn(
            "whole_epochs", zeroifnull(floor(try_divide("target", "source_size")))
        )
        sources = sources.join(_find_sampling_cutoffs(sizes, sources), "origin", "left")
        return cls(sizes, materialize(sources, "source_targets"), seed)

    def report(self) -> DataFrame:
        """Return each row's doc_id, size, source size and target, sampled size (``taken``), source and ``copies``."""
        return self._with_copies(self.sizes).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "origin.source",
            "copies",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return one row per planned copy, with a zero-based ``epoch`` that replaces any column of that name."""
        sampled = self._with_copies(
            docs.select(struct("*").alias("row"), *_sampling_key(self.seed))
        ).filter("copies > 0")
        repeated = sampled.select(
            "row", explode(expr("sequence(0, int(copies) - 1)")).alias("epoch")
        )
        return repeated.select(
            col("row").withField("epoch", col("epoch")).alias("row")
        ).select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        in_partial_epoch = expr("draw < last_draw OR draw = last_draw AND takes_last")
        copies = col("whole_epochs") + when(in_partial_epoch, 1).otherwise(0)
        return df.join(self.sources, "origin").withColumn("copies", copies)


def _sampling_key(seed: int) -> list[Column]:
    """Return the source wrapped in a struct as a null-safe join key, and a seeded random sort key."""
    return [
        struct("source").alias("origin"),
        uniform_draw(seed, "doc_id", "text").alias("draw"),
    ]


def _water_fill_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> Column:
    """Compute each source's target size. Each pass clamps sources above their cap and redistributes the remainder."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    level, prev_n_clamped = 0.0, None
    while True:
        is_clamped = weight * level > cap
        n_clamped, remaining_budget, unclamped_weight = sources.agg(
            count_if(is_clamped),
            F.sum("source_size") * float(budget_share)
            - zeroifnull(F.sum(when(is_clamped, cap))),
            F.sum(when(~is_clamped, weight)),
        ).first()
        if n_clamped == prev_n_clamped or not unclamped_weight:
            return least(weight * level, cap)
        level = max(level, remaining_budget / unclamped_weight)
        prev_n_clamped = n_clamped


def _find_sampling_cutoffs(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the ``draw`` that completes each source's partial epoch, and whether including it is closer to the target.

    The draws of a source with n documents are split into sqrt(n) buckets. The cutoff bucket is found first and then the
    draw within it, so no task sorts much more than sqrt(n) rows of any source.
    """
    remainders = sources.selectExpr(
        "origin",
        "target - whole_epochs * source_size AS wanted",
        "sqrt(documents) AS stretches",
    )
    rows = skew_join(sizes, remainders.filter("wanted > 0"), ["origin"])
    rows = rows.withColumn("step", floor(col("draw") * col("stretches")))
    cutoff_bucket = rows.drop("wanted").join(
        _find_cutoff_step(rows).drop("size"), ["origin", "step"]
    )
    cutoffs = _find_cutoff_step(cutoff_bucket.withColumn("step", col("draw")))
    return cutoffs.selectExpr(
        "origin", "step AS last_draw", "wanted > size / 2 AS takes_last"
    )


def _find_cutoff_step(df: DataFrame) -> DataFrame:
    """Find each source's ``step`` where the cumulative size reaches ``wanted``, and how much of that step is needed."""
    steps = df.groupBy("origin", "step").agg(
        F.sum("size").alias("size"), F.max("wanted").alias("wanted")
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("origin").orderBy("step")
    ) - col("size")
    return steps.withColumn("wanted", col("wanted") - preceding_size).filter(
        "wanted > 0 AND wanted <= size"
    )
