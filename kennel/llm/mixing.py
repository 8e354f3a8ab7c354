"""Mix sources to target weights by drawing documents without replacement.

Every source gets a budget of words. Whole passes over the source (epochs)
come first; what is left of the budget is filled by a weighted random sample:
each document draws an exponential key divided by its quality weight, and the
documents with the smallest keys are taken until the budget is reached
(Efraimidis-Spirakis sampling). Better documents thus come early more often.

A running total over a whole source would put it into one task. Instead the
keys are cut into ranges, the ranges' totals show in which range a source's
budget ends, and only that range is sorted. The result is one cut-off key per
source, against which every document is compared where it lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kennel.llm.corpus import read_documents, saved

SEED = 97
MOST_EPOCHS = 3
RANGES = 4096
WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5, 2, 1)


def text_weight(text: Column) -> Column:
    """A document's quality weight, 0.1 to 1: the fewer signs among its characters, the higher."""
    signs = F.regexp_count(text, F.lit(r"[#*$%&|<>!?{}\[\]=+/\\_~^@`0-9]"))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 5 * signs / F.greatest(F.length(text), F.lit(1))), F.lit(0.1))


def source_targets(sizes: DataFrame, weights: tuple = SOURCE_WEIGHTS,
                   most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Targets for (source, source_size) rows, adding up to the sum of the sizes.

    Sources in code-point order, NULL last, get ``weights`` in turn. A target
    stops at ``most_epochs`` times its source's size; the others share the rest
    by weight. The table has one row per source.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    df = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double"))
    df = df.withColumn("most", most_epochs * F.col("source_size").cast("double"))
    # With sources ordered by the share at which they fill up, those before some point are full.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    df = df.withColumn("level", (F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                       / F.sum("weight").over(onward))
    open_level = F.min(F.when(F.col("level") * F.col("weight") < F.col("most"), F.struct(
        F.col("most") / F.col("weight"), "level"))).over(every)["level"]
    return df.withColumn("target", F.least("most", F.coalesce(open_level * F.col("weight"), F.col("most")))).select(
        "source", "source_size", "target")


def with_keys(docs: DataFrame, ranges: int) -> DataFrame:
    """``docs`` with each row's sampling key and the range it falls into.

    Keys run from 0 without end; the ranges widen with them, so that those of
    good and poor texts are spread over many.
    """
    uniform = (F.pmod(F.xxhash64(F.lit(SEED), "draw"), F.lit(1 << 52)) + 1) / F.lit(float(1 << 52))
    drawn = -F.log(uniform) / F.col("weight")
    return docs.withColumns({"__key": F.struct(drawn.alias("k"), F.col("draw").alias("d")),
                             "__range": F.floor(ranges * drawn / (drawn + 1)).cast("int")})


def mix_plan(docs: DataFrame, most_epochs: int = MOST_EPOCHS, ranges: int = RANGES) -> DataFrame:
    """One row per source: its target, its whole passes and where its sample ends.

    ``docs`` has ``source``, ``size`` (a document's budgeted length), ``weight``
    (its quality, above 0) and ``draw`` (a random long that is the same on every
    run; repeated rows have equal ones). It is read several times, so save it
    first, without the texts. NULL sources form one source.
    """
    docs = with_keys(docs.select("source", "size", "weight", "draw"), ranges)
    sums = docs.groupBy("source", "__range").agg(F.sum("size").alias("size"))
    sources = source_targets(sums.groupBy("source").agg(F.sum("size").alias("source_size")),
                             most_epochs=most_epochs)
    size = F.greatest(F.col("source_size"), F.lit(1))
    epochs = F.least(F.floor(F.col("target") / size + 1e-9), F.lit(most_epochs)).cast("int")
    sources = sources.withColumn("epochs", epochs).withColumn(
        "rest", F.greatest(F.col("target") - F.col("epochs") * F.col("source_size"), F.lit(0.0)))

    # The range in which each source's rest ends, and what the ranges before it hold.
    so_far = Window.partitionBy("source").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    ending = (sums.withColumn("before", F.coalesce(F.sum("size").over(so_far), F.lit(0)))
              .join(sources.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s")))
              .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("size") > F.col("rest")))
              .select(F.col("source").alias("s"), F.col("__range").alias("r"), "before", "rest"))
    # Repeated rows share a key and are counted together.
    within = Window.partitionBy("source").orderBy("__key").rowsBetween(Window.unboundedPreceding, 0)
    last = (docs.join(ending, F.col("source").eqNullSafe(F.col("s")) & (F.col("__range") == F.col("r")))
            .groupBy("source", "r", "before", "rest", "__key").agg(F.max("size").alias("each"), F.count("*").alias("rows"))
            .withColumn("filled", F.col("before") + F.sum(F.col("each") * F.col("rows")).over(within)))
    fits = F.col("filled") <= F.col("rest")
    cuts = last.groupBy("source").agg(
        F.max(F.when(fits, F.col("__key"))).alias("cut"), F.min("r").alias("cut_range"),
        F.min("rest").alias("rest"), F.coalesce(F.max(F.when(fits, F.col("filled"))), F.min("before")).alias("filled"),
        F.min(F.when(~fits, F.struct("__key", "each", "rows"))).alias("next"))
    # Of repeated rows at the end as many are taken as fit.
    taken = F.when(F.col("next.rows") > 1, F.floor((F.col("rest") - F.col("filled")) / F.col("next.each"))).otherwise(0)
    cuts = cuts.withColumn("part", F.struct(F.col("next.__key").alias("key"), taken.alias("taken"))).withColumn(
        "filled", F.col("filled") + F.coalesce(F.col("part.taken") * F.col("next.each"), F.lit(0)))

    # One more document closes the gap that is left, if one comes closer than leaving it.
    gap = F.col("rest") - F.col("filled")
    cuts = cuts.withColumnRenamed("source", "s")
    away = F.abs(F.col("size") - gap)
    closing = (docs.join(cuts, F.col("source").eqNullSafe(F.col("s")))
               .where(~chosen(F.col("cut"), F.col("cut_range")) & (away < gap)
                      & ((F.col("part.taken") == 0) | (F.col("__key") != F.col("part.key"))))
               .groupBy("source").agg(F.min(F.struct(away, "__key"))["__key"].alias("closing"))).withColumnRenamed("source", "s")
    equal = (docs.join(closing, F.col("source").eqNullSafe(F.col("s")) & (F.col("__key") == F.col("closing")))
             .groupBy("s").agg(F.first("closing").alias("closing"), F.count("*").alias("closing_rows")))
    plan = sources.withColumnRenamed("source", "__s").drop("rest")
    for part in (cuts.select("s", "cut", "cut_range", "part"), equal):
        plan = plan.join(part, F.col("__s").eqNullSafe(F.col("s")), "left").drop("s")
    return saved(plan, "mix-plan")


def chosen(cut: Column, cut_range: Column) -> Column:
    """Whether a row's key lies before its source's cut-off."""
    return (F.col("__range") < cut_range) | F.coalesce(
        (F.col("__range") == cut_range) & (F.col("__key") <= cut), F.lit(False))


def mix(docs: DataFrame, plan: DataFrame, most_epochs: int = MOST_EPOCHS, ranges: int = RANGES) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and the ``copies`` to take of each row, 0 to ``most_epochs``.

    ``docs`` has the columns that ``plan`` was made from and any others; columns
    with the added names are replaced. Every row is judged where it lies, but
    for repeated rows of which only some are taken: those are numbered.
    """
    repeated = not plan.where("part.taken > 0 OR closing_rows > 1").isEmpty()
    plan = plan.select("__s", F.struct(*(c for c in plan.columns if c != "__s")).alias("__plan"))
    docs = with_keys(docs.drop("source_size", "target", "copies"), ranges)
    docs = docs.join(plan, F.col("source").eqNullSafe(F.col("__s")))
    at = lambda field: F.col(f"__plan.{field}")
    same = lambda key: F.coalesce(F.col("__key") == key, F.lit(False))
    before = F.coalesce(chosen(at("cut"), at("cut_range")), F.lit(False))
    docs = docs.withColumn("__more", (before | same(at("closing"))).cast("int"))
    if repeated:
        # Of equal rows at the end only some are taken: 1 of those that close the gap, as many as fit of the others.
        wanted = F.when(same(at("closing")), 1).when(same(at("part.key")), at("part.taken")).otherwise(0)
        docs = docs.withColumn("__wanted", F.when(before, 0).otherwise(wanted))
        turn = F.row_number().over(Window.partitionBy("__s", "__key").orderBy("__range"))
        ends = docs.where("__wanted > 0").withColumn("__more", (turn <= F.col("__wanted")).cast("int"))
        docs = docs.where("__wanted = 0").unionByName(ends).drop("__wanted")
    return (docs.withColumns({"source_size": at("source_size"), "target": at("target"),
                              "copies": F.least(at("epochs") + F.col("__more"), F.lit(most_epochs))})
            .drop("__key", "__range", "__s", "__plan", "__more"))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size`` (words of the text, 0 for NULL), ``weight`` and ``draw``."""
    return docs.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "weight": text_weight(F.col("text")), "draw": F.xxhash64("doc_id", "text")})


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix by source weight takes, repeats counted."""
    docs = measured(read_documents(spark, root, "doc_id", "text", "source")).drop("text")
    docs = saved(docs, "mix-sizes")
    return mix(docs, mix_plan(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
