"""Mix sources to target weights without repeating any source too often.

Capped water-filling sets each source's share: sources whose weight asks for
more than ``max_epochs`` times their size stop there, and the excess goes to the
others by weight until none is above.  Documents are then taken a whole number
of times, and once more for a seeded part of them that fills the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common import stored

_DIGIT = 4096  # the seeded order is searched in slices, two digits of 12 bits deep


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(documents: DataFrame, weights: Sequence[float], source_column: str = "source") -> DataFrame:
    """``source``, ``weight``: the weights in turn over the sources by code point, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = documents.select(F.col(source_column).alias("source")).distinct()
    place = (F.row_number().over(order) - 1) % len(weights)
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1))


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of ``source``, ``source_size`` and a positive ``weight``.

    The targets add up to all sizes.  Sources in the order in which they reach
    their cap: one is clamped if its cap is no more than its share of what the
    earlier clamped ones leave.  That is the end state of clamping and sharing
    the excess anew until no source is above its cap.
    """
    cap = F.col("source_size") * float(max_epochs)
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0))
    level = left / F.sum("weight").over(later)
    return (
        sources.withColumn("level", level)
        .withColumn("clamped", cap <= F.col("weight") * F.col("level"))
        .withColumn("common", F.max(F.when(~F.col("clamped"), F.col("level"))).over(everything))
        .withColumn("target", F.when(F.col("clamped"), cap).otherwise(F.least(cap, F.col("weight") * F.col("common"))))
        .drop("level", "clamped", "common")
    )


def _digits(id_column: str, seed: int) -> tuple[Column, Column]:
    order = F.xxhash64(F.lit(seed), F.col(id_column))
    return F.shiftrightunsigned(order, 52), F.shiftrightunsigned(order, 40).bitwiseAND(F.lit(_DIGIT - 1))


def mixing_plan(
    documents: DataFrame,
    weights: DataFrame,
    max_epochs: float = 3.0,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """One row per weighted source: its size, target, whole repetitions and the end of its extra part.

    The extra part is a prefix of the source's documents in a seeded order whose
    size comes as near as possible to what the whole repetitions leave open.  Its
    end is found from sums over slices of that order, so no source is sorted.
    """
    first, second = _digits(id_column, seed)
    slices = documents.select(F.col(source_column).alias("source"), first.alias("first"), second.alias("second"), word_count(F.col(text_column)).alias("size"))
    slices = stored(slices.groupBy("source", "first", "second").agg(F.sum("size").alias("size")), "mix-slices")
    sizes = slices.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = weights.where("weight > 0").select(F.col("source").alias("weight_source"), "weight")
    plan = water_fill(sizes.join(weighted, F.col("source").eqNullSafe(F.col("weight_source"))).drop("weight_source"), max_epochs)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = plan.withColumn("whole", F.floor(rate)).withColumn("open", F.col("target") - F.col("whole") * F.col("source_size"))
    plan = stored(plan.withColumnRenamed("source", "plan_source"), "mix-targets")

    def summed(rows: DataFrame, digit: str) -> DataFrame:
        running = Window.partitionBy("source").orderBy(digit)
        return rows.groupBy("source", digit).agg(F.sum("size").alias("size")).withColumn("before", F.sum("size").over(running) - F.col("size"))

    same = F.col("source").eqNullSafe(F.col("plan_source"))
    coarse = summed(slices, "first").join(plan, same).where("before + size > open")
    coarse = coarse.groupBy("source").agg(F.min(F.struct("first", "before")).alias("edge"))
    coarse = stored(coarse.select(F.col("source").alias("edge_source"), F.col("edge.first").alias("edge_first"), F.col("edge.before").alias("edge_before")), "mix-edges")
    inside = slices.join(coarse, F.col("source").eqNullSafe(F.col("edge_source")) & (F.col("first") == F.col("edge_first")))
    fine = summed(inside.select("source", "second", "size"), "second").join(plan, same).join(coarse, F.col("source").eqNullSafe(F.col("edge_source")))
    fine = fine.where("edge_before + before + size / 2 <= open").groupBy("source").agg((F.max("second") + 1).alias("end_second"))
    fine = fine.withColumnRenamed("source", "fine_source")
    return stored(
        plan.join(coarse, F.col("plan_source").eqNullSafe(F.col("edge_source")), "left")
        .join(fine, F.col("plan_source").eqNullSafe(F.col("fine_source")), "left")
        .select(
            "plan_source", "source_size", "target", "whole",
            F.coalesce("edge_first", F.lit(_DIGIT)).alias("end_first"), F.coalesce("end_second", F.lit(0)).alias("end_second"),
        ),
        "mix-plan",
    )


def with_repetitions(documents: DataFrame, plan: DataFrame, seed: int = 0, id_column: str = "doc_id", source_column: str = "source") -> DataFrame:
    """Add ``source_size``, ``target`` and ``repetitions`` to every document under a plan of the same seed.

    Documents of sources without weight are taken no time.  Input columns of
    these names are replaced.
    """
    first, second = _digits(id_column, seed)
    extra = (first < F.col("end_first")) | ((first == F.col("end_first")) & (second < F.col("end_second")))
    own = [c for c in documents.columns if c not in ("source_size", "target", "repetitions")]
    return documents.select(*own).join(plan, F.col(source_column).eqNullSafe(F.col("plan_source")), "left").select(
        *own,
        F.coalesce("source_size", F.lit(0)).alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"),
        F.coalesce(F.col("whole") + extra.cast("long"), F.lit(0)).alias("repetitions"),
    )


def mix_documents(documents: DataFrame, weights: DataFrame, max_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """The mixture itself: each document as many times as its repetitions say, columns as before.

    Null and empty texts have size 0 and are repeated like others of their
    source.  Rows that share an id are taken together.  Reruns give the same rows.
    """
    plan = mixing_plan(documents, weights, max_epochs, seed)
    keyed = with_repetitions(documents.select(F.struct("*").alias("row"), "doc_id", "source"), plan, seed)
    return keyed.where("repetitions > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("repetitions")))).select("row.*")
