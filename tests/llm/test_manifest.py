"""The manifest against one built row by row in plain Python; all rows are made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from viewerlens.llm.manifest import Manifest

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def h(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(digests):
    """The root of the tree over ``digests``, and each one's path: what stands before and after it, by level."""
    paths, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for i, path in enumerate(paths):
            start = at[i] // 3 * 3
            path.append(("".join(digests[start:at[i]]), "".join(digests[at[i] + 1:start + 3])))
            at[i] //= 3
        digests = [h("".join(digests[i:i + 3])) for i in range(0, len(digests), 3)]
    return digests[0], paths


def expected(rows, change):
    groups = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    kept = {g: sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for g in groups}
    trees = {g: tree([leaf(r) for r in kept[g]]) for g in groups}
    root, above = tree([trees[g][0] for g in groups])
    out = []
    for g, over in zip(groups, above):
        for r, path in zip(kept[g], trees[g][1]):
            folded = leaf((*r[:4], change(r)))
            for before, after in path + over:
                folded = h(before + folded + after)
            out.append((r[0], leaf(r), trees[g][0], root, "".join(b + a for b, a in path + over), folded, folded == root))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    made = [(i, "big", "en", i, f"text {i}\nof é") for i in range(3, 75)]
    made += [(i, None, None, None, None if i % 2 else "a\nb") for i in range(100, 104)] + [(200, "", "de", 0, "")]
    made += [(300 + i, f"s{i}", "en", 1, "x") for i in range(11)] + [(2 ** 62 + 1, "ü", "en", 1, "\n"), (2 ** 62 + 1, "ü", "en", 2, "\n")]
    return made + [(None, "big", "en", 1, "x\ny"), (7, "big", "en", 7, "text 7\nof é"), (7, "big", "en", 7, "another")]


@pytest.mark.parametrize("height", [1, 2, 8])
def test_manifest_equals_plain_python(spark, rows, height):
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string").withColumn("tree", F.lit("clash"))
    received = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = Manifest(height=height).proofs(docs, {"text": received}).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, "".join(b + a for b, a in zip(r.before, r.after)), r.folded_root, r.verified)
                   for r in got), key=str) == expected(rows, lambda r: r[4] if r[4] is None or r[0] is None or r[0] % 2 else r[4].replace("\n", ""))


def test_manifest_of_one_row_and_of_none(spark, rows):
    docs = spark.createDataFrame(rows[:1], "doc_id long, source string, lang string, n_chars int, text string")
    [only] = Manifest().proofs(docs).collect()
    assert only.leaf == only.subroot == only.root == only.folded_root == leaf(rows[0]) and only.verified and only.before == []
    assert Manifest().proofs(docs.where("false")).count() == 0
