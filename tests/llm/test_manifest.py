"""The Merkle manifest against trees built row by row."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vicinity.llm import manifest


def joined(digests):
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def tree(leaves):
    rows = [leaves]
    while len(rows[-1]) > 1:
        rows.append([joined(rows[-1][i : i + 2]) for i in range(0, len(rows[-1]), 2)])
    return rows


def siblings(rows, at):
    found = []
    for row in rows[:-1]:
        found += [row[i] for i in range(at // 2 * 2, min(at // 2 * 2 + 2, len(row))) if i != at]
        at //= 2
    return found


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


SCHEMA = "doc_id long, lang string, text string, size int, digest string, request int"


@pytest.fixture(scope="module")
def rows():
    """Groups of 1 to 300 rows, with nulls, repeated ids and repeated rows."""
    sizes = {"a": 300, "é": 65, "b": 64, None: 3, "": 2, "one": 1}
    made = [(i * 7 % 1000, lang, f"text {i} é", 1, "d", 2) for lang, n in sizes.items() for i in range(n)]
    made += [(None, "a", None, None, None, None), (None, "a", "", None, None, None), (5, "b", "again", 1, "d", 2)]
    return made + [(5, "b", "again", 1, "d", 2)] * 70


def leaves(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.withColumn("leaf", manifest.digest(F.col("doc_id"), F.col("text"))).repartition(5)


def test_proofs_equal_those_of_a_plain_tree(spark, rows):
    groups = defaultdict(list)
    for doc_id, lang, text, *_ in rows:
        leaf = joined([field(doc_id), field(text)])
        groups[lang].append((doc_id is not None, doc_id or 0, leaf))
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: tree([leaf for *_, leaf in sorted(groups[lang])]) for lang in langs}
    top = tree([trees[lang][-1][0] for lang in langs])
    expected = sorted(
        (leaf, trees[lang][-1][0], joined(siblings(trees[lang], at) + siblings(top, place)))
        for place, lang in enumerate(langs)
        for at, leaf in enumerate(trees[lang][0])
    )
    made = manifest.build_manifest(leaves(spark, rows))
    assert made.root == top[-1][0]
    proved = manifest.prove(made, made.leaves)
    others = F.flatten(F.transform("proof", lambda level: level["others"]))
    found = proved.select(
        "leaf", "subroot", F.sha2(F.array_join(others, ""), 256), manifest.fold(F.col("leaf"), F.col("proof"))
    ).collect()
    assert sorted(tuple(r)[:3] for r in found) == expected
    assert {r[3] for r in found} == {made.root}


def test_a_few_requests_and_an_altered_leaf(spark, rows):
    made = manifest.build_manifest(leaves(spark, rows))
    some = made.leaves.where("lang = 'a' AND rank IN (0, 63, 64, 299)")
    proved = manifest.prove(made, some)
    assert proved.columns == [*made.leaves.columns, "subroot", "proof"]
    own = manifest.fold(F.col("leaf"), F.col("proof")) == made.root
    other = manifest.fold(F.sha2("leaf", 256), F.col("proof")) == made.root
    assert [tuple(r) for r in proved.select(own, other).collect()] == [(True, False)] * 4


def test_small_tables(spark):
    none = manifest.build_manifest(leaves(spark, []))
    assert none.root is None and manifest.prove(none, none.leaves).count() == 0
    one = manifest.build_manifest(leaves(spark, [(1, "a", "x", 1, "d", 2)]))
    assert [tuple(r) for r in manifest.prove(one, one.leaves).select("leaf", "proof").collect()] == [(one.root, [])]
