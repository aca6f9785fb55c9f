"""The corpus pipeline: from raw documents to a training mix, in five stages.

Each stage takes the documents that the one before it kept, as a table in the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdesk.llm.columns import numbered
from flightdesk.llm.contamination import contaminated
from flightdesk.llm.mixing import mix_sources
from flightdesk.llm.near_duplicates import BROADCAST_IDS, near_duplicate_groups
from flightdesk.llm.secrets import redact_secrets
from flightdesk.llm.toxicity import held_out, is_toxic, toxicity_score, train
from flightdesk.plans.storage import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the classifier, fitted to the labelled ones among them, does not find toxic."""
    model = train(docs.where(~held_out("doc_id")), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(~is_toxic(model, toxicity_score(model, "text"), F.col("lang")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the lowest id, of each group of near copies; documents without an id stay."""
    grouped = near_duplicate_groups(docs)
    return grouped.where(F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True))).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no benchmark item; the digest of the text tells them apart, as ids may be null or shared."""
    docs, named_again, (text,) = numbered(docs, "text")
    marked = docs.withColumn("digest", F.md5(text))
    found = contaminated(marked, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "digest", text).select("digest").distinct().checkpoint()
    return marked.join(F.broadcast(found) if found.count() <= BROADCAST_IDS else found, "digest", "left_anti").select(*named_again)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret and ``n_chars``, if there is such a column, counted anew."""
    hidden = redact_secrets(docs)
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else hidden


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, with the number of words that it takes from each, repeats counted."""
    return mix_sources(docs).where("taken > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``; the result of the last."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
