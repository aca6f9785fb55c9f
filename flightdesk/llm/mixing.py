"""Mix sources to target weights: how many words of each document go into the training mix.

Each source gets a budget of words.  Its documents stand in random order by a hash key, and the
mix takes them in that order until the budget is spent; a budget above the source's size takes the
whole source first, once or more.  Everything is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdesk.llm.columns import numbered
from flightdesk.plans.storage import shared_dir

SHARE = 1.5
WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 2
RANGE_BITS = 12
BROADCAST_SOURCES = 100_000


def word_count(text: Column | str) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text) if isinstance(text, str) else text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, share: float = SHARE, weights: Sequence[int] = WEIGHTS, most: int = MOST_EPOCHS) -> DataFrame:
    """``sizes`` (source, source_size; one row per source) with the ``target`` words of each source.

    Sources in code-point order, null last, have ``weights`` in turn and divide ``share`` times all
    words by weight.  No target is above ``most`` times its source's size; what that leaves over is
    divided among the others again.  With a level of words per weight, a target is the lower of
    weight times level and its limit; the level is the highest that any set of limited sources asks for.
    """
    if not 0 <= share < most:
        raise ValueError("the share must lie below the number of epochs")
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weighted = ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") - 1) % len(weights) + 1))
    limited = weighted.withColumn("limit", F.col("source_size") * float(most))
    everything = Window.partitionBy()
    fuller = Window.orderBy(F.col("limit") / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda name: F.coalesce(F.sum(name).over(fuller), F.lit(0))
    asked = (F.sum("source_size").over(everything) * share - before("limit")) / (F.sum("weight").over(everything) - before("weight"))
    level = F.max("asked").over(everything)
    return limited.withColumn("asked", asked).select("source", "source_size", F.least("limit", F.col("weight") * level).alias("target"))


def mix_sources(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
    share: float = SHARE, weights: Sequence[int] = WEIGHTS, most: int = MOST_EPOCHS, seed: int = 0,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``: words in the document, its source, the budget, and the mix.

    The last document that a source's budget reaches gives only its first words, so that each source
    meets its budget exactly.  The order depends on id, text and ``seed``, so reruns agree.  Null
    sources are one source; null texts have no words.  Equal rows follow one another in the order.
    Columns of ``docs`` that carry one of the four names are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "taken")
    docs, named_again, (id_column, text_column, source_column) = numbered(docs, id_column, text_column, source_column)
    key = F.xxhash64(F.col(id_column), F.col(text_column), F.lit(seed))
    part = F.shiftrightunsigned(key, 64 - RANGE_BITS).cast("int")
    source = F.col(source_column)

    # Prefix sums over ranges of the key find the one range of each source where its budget ends.
    ranges = docs.groupBy(source.alias("source"), part.alias("part")).agg(F.sum(word_count(text_column)).alias("words"))
    shared_dir(docs.sparkSession)
    ranges = ranges.checkpoint()
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), share, weights, most)
    budget = F.round("target").cast("bigint")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs).withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
    earlier = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    reached = ranges.withColumn("earlier", earlier).alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source"))
    end = F.max(F.when(F.col("earlier") < F.col("rest"), F.struct("part", "earlier")))
    plan = reached.groupBy(F.col("t.source").alias("_source"), "source_size", "target", "epochs", "rest").agg(end.alias("end")).checkpoint()

    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    planned = docs.withColumn("_part", part).join(plan, source.eqNullSafe(F.col("_source")), "left")
    last = F.coalesce(F.col("end.part"), F.lit(-1))
    inside = planned.where(F.col("_part") != last).withColumn("size", word_count(text_column))
    inside = inside.withColumn("_more", F.when(F.col("_part") < last, F.col("size")).otherwise(0))
    # Only the documents of that range are put in order one by one.
    edge = planned.where(F.col("_part") == last).withColumn("size", word_count(text_column)).withColumn("_key", key)
    order = Window.partitionBy(source_column).orderBy("_key", id_column).rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("rest") - F.col("end.earlier") - F.coalesce(F.sum("size").over(order), F.lit(0))
    edge = edge.withColumn("_more", F.greatest(F.lit(0), F.least("size", room))).drop("_key")
    mixed = inside.unionByName(edge).withColumn("taken", F.col("epochs") * F.col("size") + F.col("_more"))
    return mixed.select(*named_again, "size", "source_size", "target", "taken")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a training mix of all sources takes from every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
