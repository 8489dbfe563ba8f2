import pytest

from kestrel.operators import words
from kestrel.plans import corpus
from tests.helpers import same_rows


@pytest.fixture()
def f2(spark):
    return spark.createDataFrame([(1, "a  b "), (2, ""), (3, "A a")], "doc_id bigint, text string")


def test_empty_word_counts(f2):
    got = {r["word"]: r["n"] for r in words.word_counts(f2).collect()}
    assert got == {"": 3, "a": 2, "b": 1, "A": 1}
    assert sum(got.values()) == 7


def test_vocabulary_and_average_length(f2):
    assert words.vocabulary_size(f2).first()["vocabulary"] == 4
    assert words.average_word_length(f2).first()["average_word_length"] == pytest.approx(0.75)
    assert words.vocabulary_size(f2, drop_empty=True).first()["vocabulary"] == 3
    assert words.average_word_length(f2, drop_empty=True).first()["average_word_length"] == pytest.approx(1.0)


def test_word_statistics_in_one_pass(f2):
    row = words.word_statistics(f2).first()
    assert (row["n_documents"], row["vocabulary"]) == (3, 4)
    assert row["average_word_length"] == pytest.approx(0.75)


def test_tabs_returns_and_code_points(spark):
    # Made-up text: a tab and a carriage return stay inside words; an emoji is one code point,
    # and a decomposed accent adds one.
    docs = spark.createDataFrame([(1, "x\ty z\r"), (2, "\U0001F600 é é")], "doc_id bigint, text string")
    got = {r["word"]: r["n"] for r in words.word_counts(docs).collect()}
    assert got == {"x\ty": 1, "z\r": 1, "\U0001F600": 1, "é": 1, "é": 1}
    lengths = (1 + 1 + 2 + 3 + 2) / 5
    assert words.average_word_length(docs).first()["average_word_length"] == pytest.approx(lengths)


def test_term_counts_keep_copies_apart(spark):
    docs = spark.createDataFrame([(1, "a a b"), (2, "a a b")], "doc_id bigint, text string")
    same_rows(words.term_counts(docs).collect(), [(1, "a", 2), (1, "b", 1), (2, "a", 2), (2, "b", 1)])


def test_empty_corpus(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert words.average_word_length(docs).first()["average_word_length"] is None
    assert words.document_count(docs).first()["n_documents"] == 0
    assert words.word_statistics(docs).first()["n_documents"] == 0


def test_salted_equals_plain(spark, f2):
    same_rows(words.salted_word_counts(f2, 3).collect(), words.word_counts(f2).collect())


@pytest.mark.parametrize(
    "job, sql",
    [
        (corpus.document_count, words.DOCUMENT_COUNT_SQL),
        (corpus.term_counts, words.TERM_COUNTS_SQL),
        (corpus.word_counts, words.WORD_COUNTS_SQL),
        (corpus.document_keywords, words.DOCUMENT_KEYWORDS_SQL),
        (corpus.salted_word_counts, words.WORD_COUNTS_SQL),
        (corpus.vocabulary_size, words.VOCABULARY_SIZE_SQL),
        (corpus.average_word_length, words.AVERAGE_WORD_LENGTH_SQL),
        (corpus.word_counts_without_empty, words.WORD_COUNTS_WITHOUT_EMPTY_SQL),
        (corpus.vocabulary_size_without_empty, words.VOCABULARY_SIZE_WITHOUT_EMPTY_SQL),
        (corpus.average_word_length_without_empty, words.AVERAGE_WORD_LENGTH_WITHOUT_EMPTY_SQL),
        (corpus.word_statistics_report, words.WORD_STATISTICS_REPORT_SQL),
    ],
)
def test_jobs_match_reference_sql(spark, sf001, duck, job, sql):
    same_rows(job(spark, sf001).collect(), duck.execute(sql).fetchall())
