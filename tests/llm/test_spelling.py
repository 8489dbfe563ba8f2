import itertools
import random

from kestrel.llm import spelling


def brute_force(words):
    """Pairs at a distance of exactly one edit, by comparing all words."""
    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    found = {w: set() for w in words}
    for a, b in itertools.combinations(words, 2):
        if near(a, b):
            found[a].add(b)
            found[b].add(a)
    return found


def test_variants_equal_brute_force(spark, monkeypatch):
    draw = random.Random(4)
    words = {"".join(draw.choices("abé", k=draw.randint(0, 7))): draw.randint(1, 60) for _ in range(700)}
    words |= {"日本語": 3, "日本": 9, "x" * 3000: 2, "x" * 2999: 4}
    near = brute_force(words)
    forms = {}
    for word, n in words.items():
        best = min(near[word], key=lambda w: (-words[w], w), default=None)
        if best is not None and words[best] >= 2 * n:
            forms[word] = best
    for frequent in (spelling.FREQUENT, 1.0, 0.0):  # the result doesn't depend on the dictionary
        monkeypatch.setattr(spelling, "FREQUENT", frequent)
        table = spark.createDataFrame([*words.items(), (None, 5)], "word string, n bigint")
        found = {r["word"]: r for r in spelling.spelling_variants(table).collect()}
        assert found.keys() == words.keys()
        for word, r in found.items():
            root = word
            while root in forms:
                root = forms[root]
            form = forms.get(word)
            assert (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) == (words[word], len(near[word]), form, words.get(form), root)


def test_word_counts(spark):
    docs = spark.createDataFrame([(1, "Été ÉTÉ, a-B b×c"), (2, None), (None, "B"), (3, "")], "doc_id bigint, text string")
    found = {r["word"]: r["n"] for r in spelling.word_counts(docs).collect()}
    assert found == {"Été": 1, "ÉtÉ": 1, "a": 1, "b": 2, "b×c": 1}
    dropped = {r["word"]: r["n"] for r in spelling.word_counts(docs, drop_one_in=1).collect()}
    assert dropped.pop("") == 2 and dropped.pop("b") == 1 and sorted(map(len, dropped)) == [2, 2, 2]


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n bigint")).collect() == []
