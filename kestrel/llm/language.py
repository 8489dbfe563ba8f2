"""Language identification with a string kernel over character n-grams.

Two texts are as similar as the share of character n-grams (all lengths up to ``MAX_GRAM``) that
occur in both, whatever their counts. Long texts are compared part by part, as the n-grams of a
whole one would fill every place they are hashed to. A kernel ridge regression per language is
fitted on a bounded sample, using a subset of it as Nyström landmarks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_GRAM = 4
#: n-grams are hashed into this many places, a power of two.
GRAM_BITS = 15
#: Characters in a part of a text at most. Even random ones fill less than half of the places.
PART = 4096
BATCH = 64
#: Tasks that add up the training sample; each sends one small matrix to the driver.
SUMMED_IN = 16
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")


def gram_presence(text: str) -> np.ndarray:
    """Which hashed n-grams of length 1 to ``MAX_GRAM`` occur anywhere in ``text``."""
    present = np.zeros(1 << GRAM_BITS, dtype=bool)
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    grams = codes
    for n in range(1, MAX_GRAM + 1):
        if n > 1:
            if len(codes) < n:
                break
            grams = grams[:-1] * np.uint32(0x01000193) + codes[n - 1 :]
        mixed = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x9E3779B1 + 2 * n)
        present[mixed >> np.uint32(32 - GRAM_BITS)] = True
    return present


def gram_features(text: str) -> np.ndarray:
    """The n-grams of all parts of ``text``: each part's presence at length 1, averaged by part length.

    The parts cover the whole text, and each reaches into the next so that no n-gram is cut. Those
    without a letter say nothing about the language and are left out.
    """
    total, length = np.zeros(1 << GRAM_BITS, dtype=np.float32), 0
    count = -(-len(text) // PART)
    for k in range(count):
        start, end = len(text) * k // count, len(text) * (k + 1) // count
        part = text[start : end + MAX_GRAM - 1]
        if _LETTER.search(part):
            present = gram_presence(part)
            total[present] += (end - start) / np.sqrt(np.count_nonzero(present))
            length += end - start
    return total / max(1, length)


class LanguageModel:
    """One kernel ridge regression per language over shared landmark texts."""

    def __init__(self, languages: list[str], weights: np.ndarray):
        self.languages = languages
        #: (n-gram, language): the landmarks' features times their coefficients. The kernel is
        #: linear in the scored text's features, so the sum over landmarks is taken once here and
        #: not again for every text, and a text's margin is the mean of its parts' margins.
        self.weights = weights

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The best language and its score from 0 to 1 for each text."""
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        known = [i for i, t in enumerate(texts) if t and _LETTER.search(t)] if self.languages else []
        for start in range(0, len(known), BATCH):
            rows = known[start : start + BATCH]
            margins = np.stack([gram_features(texts[i]) for i in rows]) @ self.weights
            best = margins.argmax(1)
            for i, k, margin in zip(rows, best, margins[np.arange(len(rows)), best]):
                names[i], scores[i] = self.languages[k], float(min(1.0, max(0.0, (margin + 1) / 2)))
        return names, scores


def _drawn_features(sample: DataFrame) -> tuple[np.ndarray, list[str]]:
    """The n-gram features of a few documents, and their languages."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [zlib.compress(gram_features(t).tobytes(), 1) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column(1)], ["grams", "lang"])

    rows = sorted((r["lang"], bytes(r["grams"])) for r in sample.mapInArrow(features, "grams binary, lang string").collect())
    found = np.empty((len(rows), 1 << GRAM_BITS), dtype=np.float32)
    for i, (_, grams) in enumerate(rows):
        found[i] = np.frombuffer(zlib.decompress(grams), dtype=np.float32)
    return found, [lang for lang, _ in rows]


def _kernel_sums(sample: DataFrame, marks: np.ndarray, weights: dict[str, float]) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """What the regression needs of the sample, added up in its tasks.

    With k the kernel values of a document with all landmarks, these are the weighted sum of
    k k' over all documents, and the weighted sum of k for each language.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, sums = np.zeros((len(marks), len(marks))), {}
        for batch in batches:
            for start in range(0, len(batch), BATCH):
                part = batch.slice(start, BATCH)
                near = (np.stack([gram_features(t) for t in part.column(0).to_pylist()]) @ marks.T).astype(float)
                langs = part.column(1).to_pylist()
                scaled = near * np.array([weights[x] for x in langs])[:, None]
                products += near.T @ scaled
                for lang, row in zip(langs, scaled):
                    sums[lang] = sums.get(lang, 0) + row
        if sums:
            found = [(None, products.tobytes()), *((lang, total.tobytes()) for lang, total in sums.items())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.binary()))], ["lang", "total"])

    ordered = sample.repartition(SUMMED_IN, "doc_id").sortWithinPartitions("lang", "doc_id").select("text", "lang")
    products, sums = np.zeros((len(marks), len(marks))), {lang: np.zeros(len(marks)) for lang in weights}
    for row in ordered.mapInArrow(add, "lang string, total binary").toLocalIterator():
        total = np.frombuffer(row["total"])
        if row["lang"] is None:
            products += total.reshape(products.shape)
        else:
            sums[row["lang"]] += total
    return products, sums


def train_language_model(
    labelled: DataFrame, per_language: int = 300, landmarks: int = 256, ridge: float = 1e-3, seed: int = 42
) -> LanguageModel:
    """Fit on about ``per_language`` documents of each language in ``labelled`` (doc_id, text, lang).

    Rows without a language or without a letter are left out. The draw depends on ``doc_id``
    alone, so reruns fit the same model. About ``landmarks`` of the documents serve as landmarks. Only
    their features reach the driver, 128 KB each; of all others it sees sums. No rows at all give a
    model that answers ``und``.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((1 << GRAM_BITS, 0), dtype=np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_003)) / 1_000_003.0
    sample = usable.where(draw < share[F.col("lang")])
    sizes = {r["lang"]: r["count"] for r in sample.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((1 << GRAM_BITS, 0), dtype=np.float32))
    # Every language has as many landmarks, drawn by another hash than the sample.
    again = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(1_000_003)) / 1_000_003.0
    wanted = landmarks / len(sizes)
    part = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, wanted / n))])
    marks, _ = _drawn_features(sample.where(again < part[F.col("lang")]).select("text", "lang"))
    if not len(marks):
        marks, _ = _drawn_features(sample.orderBy("doc_id").limit(landmarks).select("text", "lang"))

    # Each language weighs the same however many of its texts were sampled.
    products, sums = _kernel_sums(sample, marks, {lang: 1.0 / n for lang, n in sizes.items()})
    languages = sorted(sizes)
    own = np.stack([sums[x] for x in languages], axis=1)
    left = products + ridge * (marks @ marks.T).astype(float) + 1e-8 * np.eye(len(marks))
    # The target is 1 for the language itself and -1 for all others.
    coefficients = np.linalg.solve(left, 2 * own - own.sum(1, keepdims=True))
    return LanguageModel(languages, (marks.T @ coefficients).astype(np.float32))


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang_pred`` and ``score`` for each text.

    Null texts and texts without a letter get ``und`` with score 0.
    """
    shared = (model.languages, model.weights)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = LanguageModel(*shared).predict(texts.to_pylist())
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"]
        )

    return predict.asNondeterministic()(text)
