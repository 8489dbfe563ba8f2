"""Conversations as training text. All turns here are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from kestrel.llm import chat
from kestrel.llm.queries import conversation_digests

TRAPS = ["<turn>", r"<\/turn> and <\\turn>user", "</turn>\n<turn>assistant\nno", "<image 0>", "<turning> <images", "", None, "a\\nb\\", "é日本<"]


def read(rows):
    """Roles and joined contents per conversation, from its blocks in order."""
    found = {}
    for r in sorted(rows, key=lambda r: (str(r["conv_id"]), r["block"])):
        found.setdefault(r["conv_id"], []).extend((role, "".join(parts)) for role, parts in chat.read_turns(r["text"]))
    return found


@pytest.mark.parametrize("block_chars", [1 << 24, 10])
def test_any_text_and_role_reads_back(spark, block_chars):
    rows = [(1, i, role, text) for i, text in enumerate(TRAPS) for role in (text, "assistant")]
    rows += [(None, None, None, None), (2, 5, "user", "x"), (2, 5, "user", "x"), (2, None, "assistant", "first")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").withColumn("block", F.lit(1))
    formatted = chat.format_conversations(turns, block_chars).collect()
    found = read(formatted)
    assert sorted(found[1]) == sorted((role or "", text or "") for _, _, role, text in rows[: 2 * len(TRAPS)])
    assert found[None] == [("", "")]
    assert found[2] == [("assistant", "first"), ("user", "x"), ("user", "x")]
    learned = [chat.unescaped(r["text"][s["start"]:s["end"]]) for r in formatted for s in r["loss"]]
    assert sorted(learned) == sorted([t for t in TRAPS if t] + ["first"])
    assert sum(r["n_turns"] for r in formatted) == len(rows)
    assert (len(formatted) == 3) == (block_chars > 1000)


def test_attachments_become_numbered_placeholders(spark):
    parts = f"array<{chat.PART}>"
    none = dict.fromkeys(("text", "ref", "width", "height", "seconds", "pages"))
    turns = [
        (1, 0, "user", [none | {"kind": "text", "text": "see <image 0> "}, none | {"kind": "image", "ref": "a.png", "width": 57, "height": 28}]),
        (1, 1, "assistant", [none | {"kind": "text", "text": "ok"}, none | {"kind": "audio", "ref": "b.wav", "seconds": 1.5}, None]),
        (1, 2, "user", [none | {"kind": "document", "ref": "c.pdf", "pages": 2}]),
        (1, 3, "user", None),
    ]
    for block_chars in (1 << 24, 1):
        made = spark.createDataFrame(turns, f"conv_id int, turn int, role string, parts {parts}")
        rows = sorted(chat.format_conversations(made, block_chars).collect(), key=lambda r: r["block"])
        assert "".join(r["text"] for r in rows) == (
            "<turn>user\nsee <\\image 0> <image 0></turn>\n<turn>assistant\nok<audio 1></turn>\n"
            "<turn>user\n<document 2></turn>\n<turn>user\n</turn>\n"
        )
        listed = [a for r in rows for a in r["attachments"]]
        assert [(a["number"], a["ref"], a["tokens"]) for a in listed] == [(0, "a.png", 3), (1, "b.wav", 38), (2, "c.pdf", 2000)]
        assert all(r["text"][a["position"]:].startswith(f"<{a['kind']} {a['number']}>") for r in rows for a in r["attachments"])
        assert sum(r["n_attached"] for r in rows) == 2041
        assert [r["text"][s["start"]:s["end"]] for r in rows for s in r["loss"]] == ["ok"]


def test_unknown_parts_and_empty_tables(spark):
    made = spark.createDataFrame([(1, 0, "user", [{"kind": "smell"}])], "conv_id int, turn int, role string, parts array<struct<kind: string>>")
    with pytest.raises(Exception, match="smell"):
        chat.format_conversations(made).collect()
    empty = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert conversation_digests(empty).collect() == []
