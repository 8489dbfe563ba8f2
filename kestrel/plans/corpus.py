"""Word statistics jobs over the ``corpus_lines`` table of a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import words
from kestrel.tables import read_table


def _docs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "corpus_lines").select("doc_id", "text")


def document_count(spark: SparkSession, base: str) -> DataFrame:
    """The number of documents, blank and repeated ones included."""
    return words.document_count(_docs(spark, base))


def term_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per document and word: its occurrences in that document."""
    return words.term_counts(_docs(spark, base))


def word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per word: its occurrences over the corpus, the empty word included."""
    return words.word_counts(_docs(spark, base))


def salted_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Word counts taken in two rounds over 8 buckets per word."""
    return words.salted_word_counts(_docs(spark, base), buckets=8)


def vocabulary_size(spark: SparkSession, base: str) -> DataFrame:
    """The number of distinct words, the empty word included."""
    return words.vocabulary_size(_docs(spark, base))


def average_word_length(spark: SparkSession, base: str) -> DataFrame:
    """The mean code point length of the distinct words."""
    return words.average_word_length(_docs(spark, base))


def word_counts_without_empty(spark: SparkSession, base: str) -> DataFrame:
    """Per non-empty word: its occurrences over the corpus."""
    return words.word_counts(_docs(spark, base), drop_empty=True)


def vocabulary_size_without_empty(spark: SparkSession, base: str) -> DataFrame:
    """The number of distinct non-empty words."""
    return words.vocabulary_size(_docs(spark, base), drop_empty=True)


def average_word_length_without_empty(spark: SparkSession, base: str) -> DataFrame:
    """The mean code point length of the distinct non-empty words."""
    return words.average_word_length(_docs(spark, base), drop_empty=True)


def word_statistics_report(spark: SparkSession, base: str) -> DataFrame:
    """Documents, vocabulary and mean distinct-word length, in one pass."""
    return words.word_statistics(_docs(spark, base))


def document_keywords(spark: SparkSession, base: str) -> DataFrame:
    """Per document: the 10 words that set it apart most from the rest of the corpus."""
    return words.document_keywords(_docs(spark, base))
