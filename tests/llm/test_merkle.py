import hashlib

from pyspark.sql import functions as F

from kestrel.llm import merkle


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(leaves):
    found = [leaves]
    while len(found[-1]) > 1:
        found.append([digest(found[-1][i:i + 8]) for i in range(0, len(found[-1]), 8)])
    return found


def expected(rows):
    """doc_id, subroot, root, proof and verdict of every (doc_id, lang, leaf, claim), computed level by level."""
    groups = {}
    for doc_id, lang, leaf, claim in rows:
        groups.setdefault((lang is not None, (lang or "").encode()), []).append((doc_id is not None, doc_id or 0, leaf, claim))
    trees = {g: levels([r[2] for r in sorted(found)]) for g, found in groups.items()}
    names = sorted(groups)
    top = levels([trees[g][-1][0] for g in names])
    for at, g in enumerate(names):
        for place, (known, doc_id, leaf, claim) in enumerate(sorted(groups[g])):
            proof, node = [], claim
            for tree, i in ((trees[g], place), (top, at)):
                for level in tree[:-1]:
                    first = i - i % 8
                    proof += level[first:i] + level[i + 1:first + 8]
                    node = digest([*level[first:i], node, *level[i + 1:first + 8]])
                    i //= 8
            yield (doc_id if known else None, leaf, trees[g][-1][0], top[-1][0], digest(proof), node, node == top[-1][0])


def test_proofs_equal_a_plain_tree(spark):
    assert merkle.BLOCK < 6000  # more than one block
    rows = [(i, "en" if i % 10 else None, digest(str(i)), digest(str(i if i % 5 else -i))) for i in range(7000)]
    rows += [(i, f"l{i}", digest("x"), digest("x")) for i in range(20)] + [(7, "en", digest("7"), digest("7")), (None, "", digest("n"), digest("n"))]
    table = spark.createDataFrame(rows, "doc_id bigint, lang string, mine string, theirs string").withColumn("Root", F.lit(1))
    found = merkle.manifest(table, F.col("lang"), ["doc_id"], F.col("mine"), F.col("theirs"), keep=("doc_id", "Root"))
    assert found.columns == ["doc_id", "root", "leaf", "subroot", "proof_sha256", "folded_root", "verified"]
    got = [tuple(r) for r in found.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified").collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)


def test_row_digest_and_single_rows(spark):
    one = spark.createDataFrame([(5, None, "é")], "doc_id bigint, lang string, text string")
    row = merkle.manifest(one, F.col("lang"), ["doc_id"], merkle.row_digest([F.col("doc_id"), F.col("lang"), F.col("text")])).first()
    leaf = digest(["1:5", "-", "2:é"])
    assert (row["leaf"], row["subroot"], row["root"], row["folded_root"]) == (leaf,) * 4 and row["verified"]
    assert row["proof_sha256"] == digest([])
    assert merkle.manifest(one.limit(0), F.col("lang"), ["doc_id"], F.col("text")).collect() == []
