"""Prepare a corpus for training: from raw documents to encoded ones, in five stages.

Each stage is a function of (spark, docs, folder of tables) and returns a table. The next stage
reads it back from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import language, lines, mixing, pieces, simhash
from kestrel.llm.queries import held_out, model_path
from kestrel.session import new_run_id, shared_dir
from kestrel.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language that the corpus labels teach; others have no text to read.

    Labels that teach no language reject no text with a letter.
    """
    model = language.train_language_model(docs.where(~held_out(F.col("doc_id"))))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language.predicted_language(model, F.col("text")))
    return found.where(F.col("_found")["lang_pred"] != language.UNDETERMINED).select(*docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop long lines that at least 5 documents share, and documents left without any text."""
    kept = lines.drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    return kept.where("n_dropped = 0 or trim(text) != ''").select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the weighted mix of sources does."""
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The ids that a model is trained on, with the byte at which each piece of the text ends."""
    found = pieces.encode_documents(docs.select("doc_id", "source", "text"), model_path())
    return found.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language ID", known_language),
    ("line dedup", without_shared_lines),
    ("SimHash near-dedup", without_near_duplicates),
    ("source mix", mixed),
    ("SentencePiece encoding", encoded),
]


def _discard(spark: SparkSession, table: str) -> None:
    """Delete a table that this run wrote and that nothing reads any more."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table of the folder; returns the encoded documents.

    Only the last stage's table stays in the shared folder.
    """
    docs, last = read_table(spark, sf_dir, "documents"), None
    target = f"{shared_dir(spark)}/corpus/{new_run_id()}"
    for number, (_, stage) in enumerate(STAGES, 1):
        written = f"{target}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
        if last:
            _discard(spark, last)
        last = written
    return docs
