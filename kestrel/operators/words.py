"""Word and vocabulary statistics of a corpus with one document per row.

Words are the pieces between U+0020 space characters, so a document with s spaces has s + 1
words. Double, leading and trailing spaces, and an empty document, give the empty word, which
counts like any other unless ``drop_empty`` is set. Tabs, carriage returns and punctuation stay
inside words, and words are compared by code points (no case folding or Unicode normalisation).

Plans: every count is a partial-then-final hash aggregate, so frequent words (and the empty
word) are combined inside each task before the shuffle. Distinct counts group by word first and
count the groups, which Spark also runs in two phases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.salting import salted_aggregate, salted_join
from kestrel.session import shared_dir

# A word in more documents than this is joined over several keys, one per this many documents.
HOT_WORD_ROWS = 1_000_000


def split_words(text: str = "text"):
    """The words of column ``text``: an array with one element per space-separated piece."""
    return F.split(F.col(text), " ", -1)


def words(docs: DataFrame, drop_empty: bool = False, with_position: bool = False) -> DataFrame:
    """One row per word occurrence: ``doc_id``, ``word`` (and ``pos``, its 0-based place)."""
    if with_position:
        out = docs.select("doc_id", F.posexplode(split_words()).alias("pos", "word"))
    else:
        out = docs.select("doc_id", F.explode(split_words()).alias("word"))
    return out.where(F.col("word") != "") if drop_empty else out


def document_count(docs: DataFrame) -> DataFrame:
    """One row: ``n_documents``, blank and repeated documents included."""
    return docs.agg(F.count(F.lit(1)).alias("n_documents"))


def term_counts(docs: DataFrame, drop_empty: bool = False) -> DataFrame:
    """Per (document, word) that occurs: ``n``, its occurrences in that document."""
    return words(docs, drop_empty).groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("n"))


def word_counts(docs: DataFrame, drop_empty: bool = False) -> DataFrame:
    """Per distinct word: ``n``, its occurrences over the corpus."""
    return words(docs, drop_empty).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def salted_word_counts(docs: DataFrame, buckets: int = 8, drop_empty: bool = False) -> DataFrame:
    """The counts of :func:`word_counts`, taken in two rounds over ``buckets`` per word.

    The bucket of an occurrence is a hash of its document and position, so the copies of a very
    frequent word spread evenly over the first round.
    """
    occurrences = words(docs, drop_empty, with_position=True)
    return salted_aggregate(
        occurrences,
        keys=["word"],
        value="word",
        fn="count",
        buckets=buckets,
        salt=F.xxhash64("doc_id", "pos"),
        alias="n",
    )


def document_keywords(docs: DataFrame, n: int = 10, hot_rows: int = HOT_WORD_ROWS) -> DataFrame:
    """The ``n`` words that set each document apart most: ``doc_id``, ``rank``, ``word`` and ``weight``.

    The weight of a word is its occurrences in the document times ln(N / df), with N the number of all
    documents and df of those that contain it. Weights that agree to about 9 digits are ties, which go to the
    smaller word in code point order. The empty word is left out. A document with fewer words lists them all.

    A word that more than ``hot_rows`` documents contain is joined over several keys, and every task ranks its
    own rows first, so that only candidates for a document's list are shuffled to it.
    """
    shared_dir(docs.sparkSession)
    terms = term_counts(docs, drop_empty=True)
    spread = terms.groupBy("word").agg(F.count("*").alias("df")).checkpoint()
    hot = spread.where(F.col("df") > hot_rows).select("word", F.ceil(F.col("df") / hot_rows).cast("int").alias("_salts"))
    weight = F.col("n") * F.log(F.lit(float(docs.count())) / F.col("df"))
    weighted = salted_join(terms, spread, "word", hot, ["doc_id"]).select("doc_id", "word", weight.alias("weight"))
    # The logarithm of a weight turns its relative precision into decimals; a weight of 0 has none and comes last.
    order = Window.partitionBy("doc_id").orderBy(F.round(F.ln("weight"), 9).desc_nulls_last(), "word")
    ranked = weighted.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select("doc_id", "rank", "word", "weight")


def vocabulary_size(docs: DataFrame, drop_empty: bool = False) -> DataFrame:
    """One row: ``vocabulary``, the exact number of distinct words."""
    return words(docs, drop_empty).agg(F.count_distinct("word").alias("vocabulary"))


def average_word_length(docs: DataFrame, drop_empty: bool = False) -> DataFrame:
    """One row: ``average_word_length``, the mean code point length over distinct words.

    The mean is over the vocabulary, not over occurrences; the empty word has length 0. It is
    null when there are no words.
    """
    distinct = words(docs, drop_empty).select("word").distinct()
    return distinct.agg(F.avg(F.length("word")).cast("double").alias("average_word_length"))


def word_statistics(docs: DataFrame) -> DataFrame:
    """One row: ``n_documents``, ``vocabulary`` and ``average_word_length``, in one pass.

    Every document yields at least one word (an empty one gives the empty word), so counting the
    first word of each document counts the documents while the words are grouped.
    """
    per_word = (
        words(docs, with_position=True)
        .groupBy("word")
        .agg(F.count(F.when(F.col("pos") == 0, 1)).alias("_docs"))
    )
    return per_word.agg(
        F.coalesce(F.sum("_docs"), F.lit(0)).cast("bigint").alias("n_documents"),
        F.count(F.lit(1)).alias("vocabulary"),
        F.avg(F.length("word")).cast("double").alias("average_word_length"),
    )


# Reference SQL for the queries above, written for DuckDB over a view named corpus_lines.
# DuckDB's string_split keeps empty pieces, so it splits exactly as the queries do.

_WORDS_SQL = "SELECT doc_id, unnest(string_split(text, ' ')) AS word FROM corpus_lines"

DOCUMENT_COUNT_SQL = "SELECT count(*)::BIGINT AS n_documents FROM corpus_lines"

TERM_COUNTS_SQL = f"SELECT doc_id, word, count(*)::BIGINT AS n FROM ({_WORDS_SQL}) GROUP BY doc_id, word"

WORD_COUNTS_SQL = f"SELECT word, count(*)::BIGINT AS n FROM ({_WORDS_SQL}) GROUP BY word"

WORD_COUNTS_WITHOUT_EMPTY_SQL = (
    f"SELECT word, count(*)::BIGINT AS n FROM ({_WORDS_SQL}) WHERE word <> '' GROUP BY word"
)

VOCABULARY_SIZE_SQL = f"SELECT count(DISTINCT word)::BIGINT AS vocabulary FROM ({_WORDS_SQL})"

VOCABULARY_SIZE_WITHOUT_EMPTY_SQL = (
    f"SELECT count(DISTINCT word)::BIGINT AS vocabulary FROM ({_WORDS_SQL}) WHERE word <> ''"
)

AVERAGE_WORD_LENGTH_SQL = (
    f"SELECT avg(length(word))::DOUBLE AS average_word_length FROM (SELECT DISTINCT word FROM ({_WORDS_SQL}))"
)

AVERAGE_WORD_LENGTH_WITHOUT_EMPTY_SQL = (
    "SELECT avg(length(word))::DOUBLE AS average_word_length "
    f"FROM (SELECT DISTINCT word FROM ({_WORDS_SQL}) WHERE word <> '')"
)

WORD_STATISTICS_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM corpus_lines)::BIGINT AS n_documents,
       count(*)::BIGINT AS vocabulary,
       avg(length(word))::DOUBLE AS average_word_length
FROM (SELECT DISTINCT word FROM ({_WORDS_SQL}))
"""

DOCUMENT_KEYWORDS_SQL = """
WITH t AS (SELECT doc_id, word, count(*) AS n
           FROM (SELECT doc_id, unnest(string_split(text, ' ')) AS word FROM corpus_lines) WHERE word <> '' GROUP BY ALL),
d AS (SELECT word, count(*) AS df FROM t GROUP BY word),
w AS (SELECT doc_id, word, n * ln((SELECT count(*) FROM corpus_lines)::DOUBLE / df) AS weight FROM t JOIN d USING (word)),
r AS (SELECT *, row_number() OVER (
        PARTITION BY doc_id ORDER BY CASE WHEN weight > 0 THEN round(ln(weight), 9) END DESC NULLS LAST, word) AS rank
      FROM w)
SELECT doc_id, rank::INTEGER AS rank, word, weight FROM r WHERE rank <= 10
"""
