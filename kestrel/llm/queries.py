"""Corpus jobs over a folder of tables, one function per job taking ``(spark, folder)``."""

from __future__ import annotations

import hashlib
import os
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kestrel.llm import chat, language, lines, merkle, mixing, nearest, pieces, pseudonyms, secrets, simhash, spans, spelling, vectors
from kestrel.tables import read_table


def model_path() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 50 words that an earlier document holds."""
    kept = spans.drop_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document, and how many of them look live rather than copied."""
    found = secrets.scan_secrets(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    base = F.filter("secrets", lambda s: s["kind"] != "opaque")

    def joined(rows: Column) -> Column:
        return F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from each document, and at which slot it first does."""
    plan, _ = mixing.mix_sources(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source", "first_slot")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model fitted on documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = language.train_language_model(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", language.predicted_language(model, F.col("text")).alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "found.lang_pred", "found.score")


def pseudonym_key(spark: SparkSession) -> str:
    """The secret in the setting ``spark.kestrel.pseudonymKey``, or a random one that nobody can reverse."""
    return spark.conf.get("spark.kestrel.pseudonymKey", None) or os.urandom(32).hex()


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their personal data replaced by pseudonyms of the same format.

    Runs with the same key give the same pseudonyms.
    """
    docs = read_table(spark, folder, "documents")
    replaced = docs.select("doc_id", pseudonyms.pseudonymized(F.col("text"), pseudonym_key(spark)).alias("new"))
    return replaced.select("doc_id", "new.text", F.size("new.spans").cast("long").alias("n_replaced"), "new.spans")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth embedding among all others."""
    return nearest.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings grouped by a cosine of 0.95 or more."""
    return vectors.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the long lines that at least 5 documents share."""
    kept = lines.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


@F.arrow_udf(StringType())
def ids_digest(ids: pa.Array) -> pa.Array:
    """The SHA-256 of each row's ids as little-endian unsigned 32-bit integers."""
    values, ends = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
    return pa.array([hashlib.sha256(np.ascontiguousarray(values[i:j])).hexdigest() for i, j in zip(ends[:-1], ends[1:])])


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Each document encoded to pieces, with the bytes of the text that each piece covers, and decoded again."""
    docs, model = read_table(spark, folder, "documents"), model_path()
    ids = pieces.encode_documents(docs.select("doc_id", "text"), model)
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), ids_digest("ids").alias("ids_sha256"),
        F.sha2(pieces.decoded(F.col("ids"), model), 256).alias("decoded_sha256"), ids_digest("ends").alias("ends_sha256"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as training text, read them back, and digest what was read.

    Per conversation: conv_id, ``n_turns``, the digest of its roles and texts, the length and digest of what
    assistants write (read through the loss mask), and the length of the formatted text.
    """
    formatted = chat.format_conversations(turns.select("conv_id", "turn", "role", "text"))
    kind = formatted.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: list | None = None
        for batch in batches:
            done = []
            for i in range(len(batch)):
                block = {name: batch.column(name)[i].as_py() for name in ("conv_id", "block", "text", "loss")}
                if block["block"] == 0:
                    done += [known] if known else []
                    known = [block["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text = block["text"]
                for role, parts in chat.read_turns(text):
                    known[1] += 1
                    known[2].update(f"{role}\n{''.join(parts)}\n".encode())
                for span in block["loss"]:
                    written = chat.unescaped(text[span["start"]:span["end"]])
                    known[3] += len(written)
                    known[4].update(written.encode())
                known[5] += len(text)
            yield as_batch(done, batch.schema.field("conv_id").type)
        if known:
            yield as_batch([known], batch.schema.field("conv_id").type)

    def as_batch(rows: list[list], key: pa.DataType) -> pa.RecordBatch:
        columns = [[v.hexdigest() if hasattr(v, "hexdigest") else v for v in column] for column in zip(*rows)] or [[]] * 6
        types = [key, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    schema = f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return formatted.mapInArrow(read, schema)


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The usual spelling of each word of 5 letters or more, with misspellings planted at a known rate."""
    counts = spelling.word_counts(read_table(spark, folder, "documents"), drop_one_in=97)
    return spelling.spelling_variants(counts.where((F.char_length("word") >= 5) & (F.col("n") >= 3)))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against one digest of the corpus; a third is checked in lower case and must fail."""
    docs, text = read_table(spark, folder, "documents"), F.col("text")
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.lit(False))

    def leaf(content: Column) -> Column:
        return merkle.row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), content])

    return merkle.manifest(docs, F.col("lang"), ["doc_id"], leaf(text), leaf(F.when(tampered, lowered).otherwise(text)))
