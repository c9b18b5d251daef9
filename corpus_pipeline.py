"""From raw documents to training data, in five stages.

Low-quality documents go first, then passages that stand in earlier documents,
then near-duplicates, then documents that hold benchmark items; what is left
is encoded.  Each stage reads what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstats.llm import decontamination, jobs, line_dedup, near_duplicates, pieces, quality_classifier
from viewstats.session import new_run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str, least: float = 0.3) -> DataFrame:
    """Documents that the compression classifier scores ``least`` or more.

    It learns from the labelled documents among ``docs``; without any, all stay.
    """
    model = quality_classifier.fit(docs, jobs.table(spark, sf_dir, "labels"), ~jobs.held_out())
    return docs.where(quality_classifier.quality_score(spark, model, F.col("text")) >= least)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the three-line passages of earlier ones; those of which nothing is left go.

    ``n_chars`` follows the text.
    """
    cut = line_dedup.remove_repeated_lines(docs)
    changed = F.size("removed_lines") > 0
    cut = cut.where(~changed | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(changed, length).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one_per_class(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    marked = decontamination.mark_contamination(spark, docs, jobs.table(spark, sf_dir, "benchmark"))
    return marked.where(F.size("matches") == 0).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as piece numbers: doc_id, lang, source, pieces, n_pieces."""
    encoded = docs.select("doc_id", "lang", "source", pieces.encode_text(spark, jobs.vocabulary(), F.col("text"))["pieces"].alias("pieces"))
    return encoded.withColumn("n_pieces", F.size("pieces"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", cut_repeated_passages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_documents),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each result is a table in the session's work folder."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = jobs.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
