"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a budget of words.  Whole epochs of the source come first;
what remains of the budget is filled with an Efraimidis-Spirakis sample: each
document draws an exponential key divided by its quality weight, and documents
are taken in key order until their running size reaches the remaining budget.

The running sum never sorts a source in one task.  Keys are first summed in
bins, which tells for every source the one bin where its budget runs out; only
that bin's documents are ordered.  The outcome is one cut-off key per source,
so no text is shuffled and the full rows are filtered where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursetrail.functions.joins import sized_broadcast
from coursetrail.llm.words import WORD_PATTERN
from coursetrail.session import materialize

#: Bins of the sampling key between a value and e times that value.  Whatever the
#: weights, a bin expects at most one in e * KEY_BINS documents of a source.
KEY_BINS = 512

PLAN_COLUMNS = ("source_size", "target", "epochs", "cutoff")


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def letter_share(text: Column) -> Column:
    """Share of letters and blanks in a text, a plain quality weight from 0.05 to 1."""
    kept = F.length(F.regexp_replace(text, r"[^\p{L}\s]+", ""))
    return F.greatest(F.coalesce(kept / F.nullif(F.length(text), F.lit(0)), F.lit(0.0)), F.lit(0.05))


def source_targets(sizes: DataFrame, cycle: tuple[int, ...], max_epochs: int) -> DataFrame:
    """Targets of the sources in ``sizes`` (source, source_size), which sum to all sizes.

    Sources in code-point order, null last, weigh the numbers of ``cycle`` in
    turn.  A target stops at ``max_epochs`` times its source's size; the excess
    goes to the other sources by weight until none is above its limit.  That
    common level per unit of weight is the largest among those found by filling
    the sources up in the order of limit over weight.  There is one row per
    source, so the windows hold no more than that.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").isNull(), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return (
        sizes.withColumn("_weight", weights[(F.row_number().over(in_order) - 1) % len(cycle)])
        .withColumn("_limit", (F.col("source_size") * max_epochs).cast("double"))
        .withColumn("_left", F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
        .withColumn("_shared", F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
        .withColumn("_level", F.max(F.col("_left") / F.col("_shared")).over(everything))
        .select("source", "source_size", F.least("_limit", F.col("_level") * F.col("_weight")).alias("target"))
    )


def _with_source(rows: DataFrame, by_source: DataFrame, how: str = "inner") -> DataFrame:
    """Join a table of one row per source, in which null is a source too."""
    other = by_source.withColumnRenamed("source", "_other")
    return rows.join(other, F.col("source").eqNullSafe(F.col("_other")), how).drop("_other")


def _bin(draw: Column) -> Column:
    """The bin of a sampling key, on a logarithmic scale: a weight only shifts the keys on it."""
    return F.floor(F.log(F.greatest(draw, F.lit(1e-300))) * KEY_BINS)


def mix_sources(docs: DataFrame, *, key: str = "doc_id", text: str = "text", source: str = "source",
                weight: Column | None = None, cycle: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3,
                seed: int = 17) -> DataFrame:
    """Add size, source_size, target, copies and taken to every row of ``docs``.

    ``copies`` says how often the mix takes the document and ``taken`` is its
    size times that.  ``weight`` is the quality weight of the sampling
    (``letter_share`` of the text unless given; null counts as 1).  A source's
    taken words differ from its target by at most half of one document.

    Null and empty texts have size 0; a null source is a source of its own.
    Rows equal in key and text draw the same key and share their fate.
    Existing columns with the names of the new ones are replaced.  The same
    rows give the same mix, however they are partitioned.
    """
    weight = letter_share(F.col(text)) if weight is None else weight
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), 11) + 1) / float(2**53 + 1)
    exponential = -F.log(uniform) / F.greatest(F.coalesce(weight, F.lit(1.0)), F.lit(1e-6))
    new = ("size", "_draw", *PLAN_COLUMNS, "copies", "taken")
    held = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in new or c in (key, text, source)])
    drawn = held.withColumns({"size": word_count(F.col(text)), "_draw": exponential})

    draws = materialize(drawn.select(F.col(source).alias("source"), "size", "_draw"), "mix-draws")
    bins = draws.groupBy("source", _bin(F.col("_draw")).alias("bin")).agg(F.sum("size").alias("words"))
    sizes = bins.groupBy("source").agg(F.sum("words").alias("source_size"))
    plan = (
        source_targets(sizes, cycle, max_epochs)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
        .withColumn("_rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    plan = materialize(plan, "mix-plan")
    running = Window.partitionBy("source").orderBy("bin")
    filled = bins.withColumn("_before", F.sum("words").over(running) - F.col("words"))
    last_bin = (
        _with_source(filled, plan.select("source", "_rest"))
        .where(F.col("_before") <= F.col("_rest"))
        .groupBy("source").agg(F.max_by(F.struct("bin", "_before", "_rest"), "bin").alias("_at"))
        .select("source", "_at.*")
    )
    inside = _with_source(draws, last_bin).where(_bin(F.col("_draw")) == F.col("bin"))
    in_key_order = Window.partitionBy("source").orderBy("_draw").rangeBetween(Window.unboundedPreceding, 0)
    ordered = inside.withColumn("_after", F.col("_before") + F.sum("size").over(in_key_order))
    cutoffs = (
        ordered.groupBy("source").agg(
            F.max(F.when(2 * F.col("_after") - F.col("size") <= 2 * F.col("_rest"), F.col("_draw"))).alias("_fits"),
            F.min("_draw").alias("_first"))
        # If none of the bin's documents fits, only those before the first are taken.
        .select("source", F.coalesce("_fits", F.col("_first") * (1 - 1e-15) - 1e-300).alias("cutoff"))
    )
    plan = materialize(_with_source(plan, cutoffs, "left").select(
        F.col("source").alias("_source"), "source_size", "target", "epochs",
        F.when(F.col("_rest") > 0, F.col("cutoff")).alias("cutoff")), "mix-cutoffs")
    copies = F.col("epochs") + F.when(F.col("_draw") <= F.col("cutoff"), 1).otherwise(0)
    return (
        # One row per source: sent to all tasks after a count, so a large source stays spread.
        drawn.join(sized_broadcast(plan), F.col(source).eqNullSafe(F.col("_source")))
        .withColumn("copies", copies.cast("int"))
        .withColumn("taken", F.col("size") * F.col("copies"))
        .drop("_draw", "_source", "epochs", "cutoff")
    )


def take_copies(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mix itself: every row as often as ``copies`` says, with ``columns`` only."""
    return mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*columns)
