"""Text operators against plain versions of themselves, on small rows made up for the tests."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from kestrel.llm import language, lines, mixing, pieces, pseudonyms, secrets, simhash, spans
from kestrel.sources.documents import read_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_lines string"
SHARED = "This license line is shared by very many of the documents here."


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    words = [f"w{i}" for i in range(40)]
    passage = " ".join(rng.choice(words) for _ in range(70))
    out = []
    for i in range(60):
        own = " ".join(rng.choice(words) for _ in range(rng.randint(1, 90)))
        text = f"{own}\n{SHARED if i % 3 else SHARED.upper()}  \n{own[:20]}"
        if i % 4 == 0:
            text = f"x{i} {passage} y{i}\n{text}"
        out.append((i, text, "en" if i % 2 else "fr", f"s{i % 4}", "theirs"))
    out += [(60, None, None, None, None), (61, "", "en", "s1", ""), (62, " \t ", None, None, None), (63, "é" * 200_000, "fr", "s1", None)]
    out += [(64, out[0][1], None, "s2", None), (65, out[0][1], None, "s2", None), (64, out[0][1], None, "s2", None)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_lines(docs, rows, none):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\f\r"))

    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    want = Counter()
    for i, text, *_ in rows:
        own = (text or "").split("\n")
        kept = [x for x in own if len(holders[key(x)]) < 5 or i == max(holders[key(x)])]
        want[i, "\n".join(kept), len(own), len(own) - len(kept)] += 1
    got = lines.drop_repeated_lines(docs)
    assert got.columns == docs.columns + ["n_dropped"]
    assert Counter(tuple(r) for r in got.select("doc_id", "text", "n_lines", "n_dropped").collect()) == want
    assert lines.drop_repeated_lines(none).count() == 0


@pytest.mark.parametrize("shard", [2048, 1])
def test_repeated_passages(docs, rows, none, monkeypatch, shard):
    monkeypatch.setattr(spans, "SHARD", shard)
    window, first = 12, {}
    for i, text, *_ in rows:
        words = (text or "").split()
        for k in range(len(words) - window + 1):
            run = tuple(words[k : k + window])
            first[run] = min(i, first.get(run, i))
    want = Counter()
    for i, text, *_ in rows:
        words, gone = (text or "").split(), set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] < i:
                gone.update(range(k, k + window))
        want[i, " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)] += 1
    got = spans.drop_repeated_passages(docs, window).select("doc_id", "text", "n_words", "n_removed")
    assert Counter(map(tuple, got.collect())) == want
    assert spans.drop_repeated_passages(none).count() == 0


def test_repeated_passages_of_text_files(spark, scratch):
    passage, numbers = " ".join(f"p{i}" for i in range(60)), " ".join(f"n{i}" for i in range(30))
    spark.createDataFrame([(f"{own} {passage} {numbers if own == 'b' else own}",) for own in "abc"], "text string").coalesce(1).write.text(f"{scratch}/texts")
    got = spans.drop_repeated_passages(read_documents(spark, f"{scratch}/texts")).orderBy("doc_id").collect()
    assert [(r["text"], r["n_removed"]) for r in got] == [(f"a {passage} a", 0), (f"b {numbers}", 60), ("c c", 60)]


def test_automaton_matches_brute_force():
    rng = random.Random(3)
    added = [[rng.randint(0, 2) for _ in range(20)] for _ in range(4)]
    text, automaton = [rng.randint(0, 2) for _ in range(200)], spans.SuffixAutomaton()
    for words in added:
        automaton.add(words)
    runs = {tuple(w[i:j]) for w in added for i in range(20) for j in range(i + 1, 21)}
    want = [max((n for n in range(1, min(i, 20) + 1) if tuple(text[i - n : i]) in runs), default=0) for i in range(1, 201)]
    assert list(automaton.matches(text)) == want


def _components(prints, bits):
    left, groups = set(prints), {}
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            at = todo.pop()
            group.add(at)
            near = {x for x in left if (x ^ at).bit_count() <= bits}
            left -= near
            todo += near
        groups |= dict.fromkeys(group, frozenset(group))
    return groups


def test_pairs_need_enough_shared_bytes_and_few_enough_changed_bits():
    changes = [0, 0x0F, 0x1F, 0x01010101, 0x0101010101, 0x0101010103 << 8]
    one = np.full(len(changes), 0x123456789ABCDEF0, dtype=np.uint64)
    found = simhash._alike(one, one ^ np.array(changes, dtype=np.uint64), 4)
    assert found.tolist() == [True, True, False, True, False, False]


def test_fingerprint_is_the_majority_of_shingle_hashes(rows):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    texts = [r[1] for r in rows] + ["One", "a b c d", "A\x0bb\u00a0c  d\te f g h", "É é X x y"]
    assert [simhash.fingerprint(t) & (1 << 64) - 1 for t in texts] == [plain(t) for t in texts]


@pytest.mark.parametrize("longest_list", [20_000, 2])
def test_fingerprints_link_like_brute_force(spark, longest_list):
    rng = random.Random(5)
    prints = {rng.getrandbits(63) for _ in range(30)} | {0, 1, 3}
    for start in list(prints)[:6]:
        for _ in range(8):
            start ^= sum(1 << b for b in rng.sample(range(63), rng.choice([1, 3, 4, 5])))
            prints.add(start)
    found = simhash.fingerprint_components(
        spark.createDataFrame([(p,) for p in prints], "fingerprint long"), max_list=longest_list
    ).collect()
    want = {p: min(g) for p, g in _components(prints, 4).items() if len(g) > 1}
    assert {r["fingerprint"]: r["component"] for r in found} == want


def test_near_duplicates(docs, rows, none):
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    groups = _components({r["fingerprint"] & (1 << 64) - 1 for r in found}, 4)
    smallest = defaultdict(lambda: 1 << 60)
    for r in found:
        group = groups[r["fingerprint"] & (1 << 64) - 1]
        smallest[group] = min(smallest[group], r["doc_id"])
    assert all(r["component_id"] == smallest[groups[r["fingerprint"] & (1 << 64) - 1]] for r in found)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(smallest.values())
    assert simhash.near_duplicates(none).count() == 0


def test_one_document_of_each_group_stays(spark):
    texts = ["one two three four five", "red green blue black white", "cat dog cow hen pig", "up down left right in"]
    data = [(None, texts[0], "a"), (None, texts[1], "a"), (7, texts[2], "a"), (7, texts[3], "b"), (7, texts[3], "a"), (None, texts[3], "a")]
    docs = spark.createDataFrame(data + data[:3], "doc_id long, text string, source string")
    kept = simhash.drop_near_duplicates(docs.repartition(3)).collect()
    assert Counter(map(tuple, kept)) == Counter(data[:3] + [data[4]])


def test_secrets(spark, none):
    # Credentials made up for the test.
    live, example = "9f" * 14, "AKIA" + "EXAMPLE7" * 2
    data = [
        (1, f"token = {live} é password: short1 api_key=abc", "a"), (2, f"key {example}", "a"), (3, f"key {example}", "b"),
        (4, None, "b"), (5, "", None), (6, "Zk3v9Qp1Lx7Rt5Wm2Ns8Yd4B is bare", None), (6, "secret='aaaaaa'", None),
    ]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string")
    found = {(r["doc_id"], s["kind"], s["start"], s["end"], s["live"]) for r in secrets.scan_secrets(docs).collect() for s in r["secrets"]}
    assert found == {
        (1, "assign", 0, 36, True), (1, "hex", 8, 36, True), (1, "assign", 39, 55, True),
        (2, "access", 4, 24, False), (3, "access", 4, 24, False), (6, "opaque", 0, 24, True), (6, "assign", 0, 14, True),
    }
    assert secrets.scan_secrets(docs).count() == len(data)
    assert secrets.scan_secrets(none).count() == 0


def test_an_example_copied_within_one_owner_is_not_live(spark):
    # Passwords made up for the test.
    data = [(i, f"note {i} password = hunter22", "a") for i in range(40)] + [(40, "password = only-once-7", "a")]
    found = secrets.scan_secrets(spark.createDataFrame(data, "doc_id long, text string, source string")).collect()
    assert {r["doc_id"] for r in found if r["secrets"][0]["live"]} == {40}


def test_the_schedule_orders_the_mix(docs, monkeypatch):
    golden = {(r["doc_id"], r["digest"]): r["first_slot"] for r in mixing.mix_sources(docs, block_words=16)[0].collect()}
    monkeypatch.setattr(mixing, "GOLDEN", 0.1)
    other = {(r["doc_id"], r["digest"]): r["first_slot"] for r in mixing.mix_sources(docs, block_words=16)[0].collect()}
    assert golden.keys() == other.keys() and golden != other


def test_mix_meets_its_targets(docs, rows, none):
    plan, mix = mixing.mix_sources(docs, block_words=16)
    got = plan.collect()
    assert len(got) == len(rows)
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    by_source = defaultdict(list)
    for r in got:
        by_source[r["source"]].append(r)
    for own in by_source.values():
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
    assert abs(sum(r["taken"] for r in got) - 1.5 * sum(r["size"] for r in got)) <= len(by_source)
    assert mix.agg(F.sum(F.col("end") - F.col("start"))).first()[0] == sum(r["taken"] for r in got)
    assert Counter(map(tuple, mixing.mix_sources(docs.repartition(5), block_words=16)[0].collect())) == Counter(map(tuple, got))
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix_sources(none)[0].count() == 0


def test_targets_stop_at_the_cap():
    assert mixing.capped_targets([10, 10, 10], [5, 2, 1], 45) == [20, pytest.approx(50 / 3), pytest.approx(25 / 3)]
    assert mixing.capped_targets([1, 0], [1, 1], 100) == [2, 0]


def test_language_of_held_out_documents(spark, data_root, none):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = F.col("doc_id") % 4 == 1
    model = language.train_language_model(docs.where(~held), per_language=60)
    found = docs.where(held).select("lang", language.predicted_language(model, F.col("text")).alias("p")).collect()
    assert sum(r["lang"] == r["p"]["lang_pred"] for r in found) >= 0.97 * len(found)
    assert all(0 <= r["p"]["score"] <= 1 for r in found)
    assert model.predict([None, "", "123 !", "a"])[0][:3] == ["und"] * 3
    assert language.train_language_model(none).predict(["text"]) == (["und"], [0.0])


def test_language_of_long_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).where("lang is not null")
    model, rng = language.train_language_model(docs, per_language=60), random.Random(1)
    # Random ids made up for the test.
    ids = "".join(rng.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJ0123456789-_/+ ") for _ in range(100_000))
    for row in docs.groupBy("lang").agg(F.array_join(F.collect_list("text"), "\n").alias("text")).collect():
        text = (row["text"] * (200_000 // len(row["text"]) + 1))[:200_000]
        assert model.predict([text + ids])[0] == [row["lang"]]


def test_pieces_equal_the_library(spark, docs, rows):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    odd = ["", "  ", " a", "a ", "a  b  ", "▁x a▁ b", "<s> </s>", "é日本 \U0001f600\n\n\tq", "\x00a b", "x" * 300 + " y"]
    texts = odd + [r[1] or "" for r in rows]
    encoder = pieces.PieceEncoder(open(model, "rb").read())
    for text, (ids, ends) in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == library.encode(text)
        assert ends.tolist() == sorted(ends) and (not len(ends) or ends[-1] == len(text.encode()))
    found = pieces.encode_documents(docs.withColumns({"original": F.col("text"), "ids": F.lit("theirs")}), model)
    assert found.columns == ["doc_id", "lang", "source", "n_lines", "original", "ids", "ends"]
    assert pieces.encode_documents(docs.limit(0), model).isEmpty()
    got = found.select(F.col("original").alias("text"), "ids", "ends", pieces.decoded(F.col("ids"), model).alias("back")).collect()
    assert len(got) == docs.count()
    for r in got:
        assert r["ids"] == library.encode(r["text"] or "", add_bos=True, add_eos=True)
        assert r["back"] == library.decode(r["ids"]) and len(r["ends"]) == len(r["ids"])


def test_pieces_cover_the_bytes_that_the_library_names():
    spec = sentencepiece_model_pb2.ModelProto.FromString(
        open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read()
    )
    texts = ["ＡＢＣ　ｄｅ  ﬁ ㍻ x ", "①é é ™ a\tb\nc", " ガ ｶﾞ ", "plain words, twice: plain words", "日本 \U0001f600 é"]
    mapped = sentencepiece_model_pb2.ModelProto.FromString(spec.SerializeToString())
    rules = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    mapped.normalizer_spec.precompiled_charsmap = sentencepiece_model_pb2.ModelProto.FromString(rules).normalizer_spec.precompiled_charsmap
    for model in (spec.SerializeToString(), mapped.SerializeToString()):
        library, encoder = SentencePieceProcessor(model_proto=model), pieces.PieceEncoder(model)
        for text, (ids, ends) in zip(texts, encoder.encode(texts)):
            want = library.encode(text, return_type="proto").pieces
            assert ids.tolist() == [p.id for p in want]
            # The library lets all but the last byte piece of a character end where the character begins.
            whole = [len(text.encode()[:end].decode(errors="ignore").encode()) for end in ends]
            assert whole == [p.end for p in want]


def test_normalisation_through_a_character_map():
    library = SentencePieceNormalizer(
        rule_name="nmt_nfkc", add_dummy_prefix=True, remove_extra_whitespaces=True, escape_whitespaces=True
    )
    spec = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    chars = pieces.CharacterMap(spec.precompiled_charsmap)
    for text in ["ＡＢＣ　ｄｅ  ﬁ ㍻ x ", "①é é ™ a\tb\nc", " ガ ｶﾞ ", "plain"]:
        got, origin = pieces.normalize(text, chars, True, True)
        assert got.decode() == library.normalize(text)
        assert len(origin) == len(got) + 1 and origin == sorted(origin)


def test_pseudonyms_keep_format_and_can_be_reversed(spark):
    # Personal data made up for the test.
    text = (
        "Mail Ann.Lee7@mail.example.com or +1 (212) 555-0134 from 10.0.200.7 on 2021-02-28 and 3/12/1999, "
        "card 4111 1111 1111 1111, id 078-05-1120; not 4111111111111112, 999.1.1.1 or 2021-02-30."
    )
    key = b"k" * 32
    new, found = pseudonyms.pseudonymize(text, key)
    assert [k for k, _, _ in found] == ["email", "phone", "ip", "iso", "dmy", "card", "ssn"]
    assert all(text[i:j] not in new for _, i, j in found)
    assert new.endswith("not 4111111111111112, 999.1.1.1 or 2021-02-30.")
    assert pseudonyms.pseudonymize(new, key, back=True)[0] == text.replace("3/12/1999", "03/12/1999")
    assert sorted(pseudonyms.permute(i, 1000, key, "t") for i in range(1000)) == list(range(1000))
    rows = spark.createDataFrame([(text,), ("",), (None,)], "text string")
    assert [r[0]["text"] for r in rows.select(pseudonyms.pseudonymized(F.col("text"), "a key")).collect()][1:] == ["", None]


def test_pseudonyms_hide_personal_hosts_and_link_spellings_of_a_phone_number():
    # Personal data made up for the test.
    key = b"k" * 32
    first, second = (pseudonyms.pseudonymize(f"{name}@janedoe.com", key)[0] for name in ("jane", "info"))
    assert "janedoe" not in first and first.endswith(".com")
    assert first.partition("@")[2] == second.partition("@")[2]
    numbers = [pseudonyms.pseudonymize(n, key)[0] for n in ("+1 212-555-0134", "212-555-0134", "(212) 555-0134")]
    assert len({"".join(c for c in n if c.isdigit())[-10:] for n in numbers}) == 1


def test_pseudonyms_of_international_formats():
    # Personal data made up for the test.
    values = ["+15551234567", "+33 6 12 34 56 78", "+34 612 345 678", "+49 151 23456789", "12/25/1990", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"]
    text, key = "; ".join(values) + "; not DE88 3704 0044 0532 0130 00, +1234567 or 13/25/1990", b"k" * 32
    new, found = pseudonyms.pseudonymize(text, key)
    assert [text[i:j] for _, i, j in found] == values
    assert [k for k, _, _ in found] == ["phone"] * 4 + ["dmy"] + ["iban"] * 2
    assert not any(v in new for v in values) and new.endswith(text[text.index("; not") :])
    assert pseudonyms.pseudonymize(new, key, back=True)[0] == text
