"""The Merkle manifest and the audit of filters against brute-force versions, over small rows that the tests make up."""

import hashlib
import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from orderlens.llm import filter_audit, merkle

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, root string, tree int"


@pytest.fixture(scope="module")
def rows():
    """Copies, missing values, empty texts, one large part, small ones, and columns whose names the operators use."""
    rng = random.Random(5)
    words = [rng.choice(["Ab", "é", "c#", "word", "other", "漢字", "X"]) + str(rng.randint(0, 60)) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 199, 200, 260]))) for _ in range(60)]
    texts += ["plain " * 250, "", None, " \n", "a b c " * 90, "Q" * 300] + ["same text"] * 20
    texts += [" ".join(f"w{i}" for i in range(300))] * 4 + texts[:9]
    rng.shuffle(texts)
    return [(3 * i, t, rng.choice(["en"] * 5 + ["de", "", None]) if i else "solo", rng.choice(["web", "web", "", None, "news"]),
             None if t is None else len(t), "root", 1) for i, t in enumerate(texts)]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_of(nodes, fanout):
    """The root and each node's siblings up to it, by the definition."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    proofs[leaf] += [nodes[j] for j in run if j != k]
        below = [[leaf for k in run for leaf in below[k]] for run in runs]
        nodes = [digest(*[nodes[k] for k in run]) for run in runs]
    return nodes[0], proofs


def manifest_of(rows, fanout):
    field = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    parts = {}
    for i, text, lang, source, n, *_ in sorted(rows, key=lambda r: r[0]):
        parts.setdefault(lang, []).append((i, digest(*map(field, (i, source, lang, n, text)))))
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: tree_of([leaf for _, leaf in parts[p]], fanout) for p in names}
    root, above = tree_of([trees[p][0] for p in names], fanout)
    return {i: (leaf, trees[p][0], root, digest(*proof, *above[k]))
            for k, p in enumerate(names) for (i, leaf), proof in zip(parts[p], trees[p][1], strict=True)}


# Blocks and exchanges so small that several rounds are needed and the last runs are short.
@pytest.mark.parametrize("fanout, block_levels, round_levels", [(2, 1, 1), (2, 2, 2), (3, 1, 1), (2, 12, 6)])
def test_manifest_proves_every_row(spark, rows, fanout, block_levels, round_levels):
    leaves = spark.createDataFrame(rows, SCHEMA).repartition(4).withColumn("leaf", merkle.row_digest("doc_id", "source", "lang", "n_chars", "text"))
    found = merkle.build_manifest(leaves, fanout=fanout, block_levels=block_levels, round_levels=round_levels).select(
        "row.*", F.col("subroot"), F.col("root").alias("top"), merkle.proof_digest(F.col("proof")).alias("digest"),
        merkle.fold(F.col("row.leaf"), F.col("proof")).alias("folded"), merkle.fold(F.sha2("row.leaf", 256), F.col("proof")).alias("wrong")).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.top, r.digest) for r in found} == manifest_of(rows, fanout)
    assert len(found) == len(rows) and all(r.folded == r.top != r.wrong for r in found)


def test_manifest_of_repeated_rows_missing_ids_and_no_rows(spark):
    leaves = spark.createDataFrame([(1, "a", "x")] * 3 + [(None, "a", "y"), (None, None, "z")], "doc_id long, lang string, leaf string")
    found = merkle.build_manifest(leaves, block_levels=1, round_levels=1).collect()
    whole = digest("z", digest(digest("y", "x"), digest("x", "x")))
    assert len(found) == 5 and {r.root for r in found} == {whole}
    assert merkle.build_manifest(leaves.limit(0)).count() == 0


def audit_of(rows, labels):
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
    first = {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(text or "", i)
    docs = {}
    for i, text, _, source, *_ in rows:
        t = text or ""
        fails = {"A": len(words(t)) < 200, "B": 100 * len(set(words(t))) < 50 * len(words(t)), "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
                 "D": bool(re.search(r"[#$%&*|]", t)), "E": first[t] < i}
        docs.setdefault(source or "", []).append(({f for f in fails if fails[f]}, *labels.get(i, (None, None))))
    found = {}
    for part, members in docs.items():
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                out = [m for m in left if f in m[0]]
                left = [m for m in left if f not in m[0]]
                total[f] += len(out)
                found[part, "".join(order), step] = [len(left), len(out), sum(f in m[0] for m in members) - len(out),
                                                     sum(m[0] == {f} for m in members), sum(m[1] == 1 for m in out), sum(m[2] == 1 for m in out)]
        for (p, order, step), row in found.items():
            if p == part:
                row.append(total[order[step - 1]])
    return found


def test_audit_replays_every_order_of_the_filters(spark, rows):
    labels = {i: (random.Random(i).choice([0, 1, None]), i % 2) for i, *_ in rows[::2]} | {10**6: (1, 1)}
    table = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id bigint, quality int, toxic int")
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = filter_audit.audit_filters(filter_audit.failure_counts(docs, table))
    assert {(r[0], r[1], r[2]): list(r)[3:] for r in found.collect()} == audit_of(rows, labels)
    assert filter_audit.audit_filters(filter_audit.failure_counts(docs.limit(0), table)).count() == 0
    # Rows without an id are copies of the first one of their text, and labels may repeat.
    odd = spark.createDataFrame([(None, "t", "a"), (None, "t", "a"), (4, "t", "b")], "doc_id bigint, text string, source string")
    counts = filter_audit.failure_counts(odd, table.union(table)).where("n > 0").collect()
    assert {(r.part, r.failed, r.n) for r in counts} == {("a", 17, 2), ("b", 1, 1)}
