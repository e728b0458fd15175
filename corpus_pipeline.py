"""From raw documents to encoded training text, stage by stage.

Each stage takes all documents that the one before kept and returns a table; its rows are
written to the shared checkpoint folder and read back, so a lost executor never
sets the run back further than one stage.  Null and empty texts pass every filter:
there is nothing in them to object to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.llm import decontamination, near_duplicates, pieces, repeated_text, toxicity
from tideflow.sinks.fs import stage
from tideflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity grade is 0."""
    return toxicity.grade_toxicity(docs, read_table(spark, folder, "labels")).where("grade = 0").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that occur more than once."""
    cut = repeated_text.remove_repeats(docs, whole_characters=True)
    text = F.when(F.col("row.text").isNotNull(), F.col("kept").cast("string"))
    return cut.select("row.*", text.alias("_kept")).withColumns({"text": F.col("_kept"), "n_chars": F.length("_kept").cast("bigint")}).drop("_kept")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't give away the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their piece ids, and whether these decode to the same text."""
    return pieces.encode_texts(docs).select("row.*", "ids", "lossless")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
