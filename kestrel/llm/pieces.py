"""Encoding text with a SentencePiece model, every piece tied to its bytes in the original text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from kestrel.llm.common import carried, restored

SPACE = "▁"
#: Characters of text encoded together.
TOGETHER = 1 << 19


class CharacterMap:
    """The compiled character map of a model: source strings and what they normalise to.

    The map is a double-array trie over UTF-8 bytes; a leaf holds the place of its replacement in
    a block of null-terminated strings. An empty map changes nothing.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], dtype="<u4").tolist()
        self.strings = compiled[4 + size :]

    def longest_prefix(self, text: bytes, start: int) -> tuple[int, bytes]:
        """Bytes of ``text`` at ``start`` that the map replaces at once (0: none), and by what."""
        if not self.units:
            return 0, b""

        def children(unit: int) -> int:
            return (unit >> 10) << ((unit & 1 << 9) >> 6)

        node, best, value = children(self.units[0]), 0, 0
        for i in range(start, len(text)):
            node ^= text[i]
            unit = self.units[node] if node < len(self.units) else 0
            if unit & (1 << 31 | 0xFF) != text[i]:
                break
            node ^= children(unit)
            if unit >> 8 & 1:
                best, value = i + 1 - start, self.units[node] & (1 << 31) - 1
        return best, self.strings[value : self.strings.index(b"\0", value)] if best else b""


def normalize(text: str, chars: CharacterMap, prefix: bool, squeeze: bool) -> tuple[bytes, list[int]]:
    """The text as the model sees it, and for each of its bytes (and its end) the source byte.

    ``prefix`` puts a space before the text; ``squeeze`` drops spaces at both ends and repeats.
    """
    source, out, origin, at = text.encode("utf-8", "replace"), bytearray(), [], 0
    mark = SPACE.encode()
    while at < len(source):
        length, new = chars.longest_prefix(source, at)
        if not length:
            length = 1 + sum(source[at] >= lead for lead in (0xC0, 0xE0, 0xF0))
            new = source[at : at + length]
        for char in new.decode("utf-8", "replace"):
            if squeeze and char == " " and (not out or out.endswith(mark)):
                continue
            if not out and prefix:
                out += mark
                origin += [at] * len(mark)
            piece = mark if char == " " else char.encode()
            out += piece
            origin += [at] * len(piece)
        at += length
    while squeeze and out.endswith(mark):
        del out[-len(mark) :], origin[-len(mark) :]
    return bytes(out), origin + [len(source)]


class PieceEncoder:
    """Encodes groups of texts.

    Where no piece spans a space that follows another character, words encode independently of
    each other, so each distinct word of a group is encoded once.
    """

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        self.chars = CharacterMap(rules.precompiled_charsmap)
        self.prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        pieces = [p.piece for p in spec.pieces]
        self.lone_space = [self.processor.piece_to_id(SPACE)]
        #: Source bytes of each piece where a mark stands for a space.
        self.lengths = np.array([
            1 if p.type == p.BYTE else len(p.piece.replace(SPACE, " ").encode()) for p in spec.pieces
        ])
        self.by_word = (
            self.prefix and not self.squeeze and not self.chars.units and spec.trainer_spec.byte_fallback
            and rules.escape_whitespaces and not any(SPACE in p.lstrip(SPACE) for p in pieces)
            and not any(p.type == p.USER_DEFINED for p in spec.pieces)
        )

    def _words(self, text: str) -> list[str]:
        """The text cut before every run of spaces, without the first space of the run."""
        if "  " in text or text[0] == " ":
            return [w[1:] for w in re.findall(" +[^ ]*", " " + text)]
        return text.split(" ")

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text the ids of its pieces, and where each piece ends in its UTF-8 bytes.

        A piece begins where the one before it ends, the first at 0.
        """
        cut = [self._words(t) if t and self.by_word and SPACE not in t else [] for t in texts]
        words = pa.array([w for row in cut for w in row], pa.string()).dictionary_encode()
        known = self.processor.encode(words.dictionary.to_numpy(zero_copy_only=False).tolist(), num_threads=1)
        known = [word or self.lone_space for word in known]
        # Lay the pieces of every word behind each other by their place among the distinct words' pieces.
        pieces = np.fromiter(chain.from_iterable(known), dtype=np.int32)
        count = np.fromiter(map(len, known), dtype=np.int64, count=len(known))
        at = words.indices.to_numpy()
        first, used = (np.cumsum(count) - count)[at], count[at]
        stops = np.cumsum(used)
        ids = pieces[np.repeat(first - (stops - used), used) + np.arange(used.sum())]
        stops, out, word, piece = np.concatenate(([0], stops)), [], 0, 0
        for text, row in zip(texts, cut):
            if row:
                word += len(row)
                own, piece = ids[piece : stops[word]], stops[word]
                # The first word's mark stands for no byte of the text.
                out.append((own, (np.cumsum(self.lengths[own]) - 1).astype(np.int32)))
            else:
                out.append(self._encode_whole(text))
        return out

    def _encode_whole(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        if not text:
            return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int32)
        ids = self.processor.encode(text)
        names = self.processor.encode(text, out_type=str)
        _, origin = normalize(text, self.chars, self.prefix, self.squeeze)
        lengths = [1 if self.processor.is_byte(i) else len(n.encode()) for i, n in zip(ids, names)]
        ends = np.minimum(np.cumsum(lengths, dtype=np.int64), len(origin) - 1)
        return np.array(ids, dtype=np.int32), np.array(origin, dtype=np.int32)[ends]


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def _grouped(texts: pa.Array) -> Iterator[list[str]]:
    """The texts, null as empty, in groups of about ``TOGETHER`` characters."""
    group, size = [], 0
    for value in texts:
        group.append(value.as_py() or "")
        size += len(group[-1])
        if size >= TOGETHER:
            yield group
            group, size = [], 0
    yield group


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows], dtype=np.int64))).astype(np.int32)
    values = np.concatenate(rows) if rows else np.zeros(0, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int32()))


def encode_documents(docs: DataFrame, model: str, begin: bool = True, end: bool = True) -> DataFrame:
    """Encode the ``text`` of every row of ``docs`` with the model file ``model``.

    Returns the other columns of ``docs`` with ``ids`` and ``ends`` put in place or added. Piece k
    covers the UTF-8 bytes ``ends[k - 1]`` to ``ends[k]`` of the text. The begin and end ids that
    frame the text cover none. A null or empty text has only these. The model is read once, where
    the job is defined, and sent along; it takes about 0.5 MB.

    Results leave a task in small groups, so its memory does not grow with Spark's Arrow batches.
    """
    proto = Path(model).read_bytes()
    rows = docs.select(carried(docs), "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(proto)
        head = [encoder.processor.bos_id()] if begin else []
        tail = [encoder.processor.eos_id()] if end else []
        for batch in batches:
            done = 0
            for group in _grouped(batch.column("text")):
                all_ids, all_ends = [], []
                for ids, ends in encoder.encode(group):
                    last = ends[-1:] if len(ends) else np.zeros(1, dtype=np.int32)
                    all_ids.append(np.concatenate([head, ids, tail]).astype(np.int32))
                    all_ends.append(np.concatenate([[0] * len(head), ends, last[: len(tail)]]).astype(np.int32))
                own = batch.column("row").slice(done, len(group))
                done += len(group)
                yield pa.RecordBatch.from_arrays([own, _lists(all_ids), _lists(all_ends)], ["row", "ids", "ends"])

    numbers = ArrayType(IntegerType())
    schema = StructType([rows.schema["row"]]).add("ids", numbers).add("ends", numbers)
    found = rows.mapInArrow(encode, schema)
    return found.select(*restored(docs.drop("text"), {"ids": F.col("ids"), "ends": F.col("ends")}))


def decoded(ids: Column, model: str) -> Column:
    """The text that the ids stand for; null for null."""
    proto = Path(model).read_bytes()

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        processor = _encoder(proto).processor
        values, ends = rows.values.to_numpy(), rows.offsets.to_numpy()
        texts = [processor.decode(values[i:j].tolist()) for i, j in zip(ends[:-1], ends[1:])]
        return pa.array(texts, pa.string(), mask=rows.is_null().to_numpy(zero_copy_only=False))

    return decode(ids)
