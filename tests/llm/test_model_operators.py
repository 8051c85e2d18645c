"""Manifests, vector codes and language models against plain versions."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import jobs, language_model, merkle_manifest, vector_codes
from starforge.session import new_work_dir
from tests.conftest import data_dir

SMALL, ODD = "sf0.001", "odd"


def rows_of(spark, folder, table):
    return spark.read.parquet(f"{data_dir(folder)}/{table}.parquet").collect()


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root of a list of digests, and each leaf's siblings with their side."""
    proofs, where, level = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(level) > 1:
        for proof, at in zip(proofs, where):
            sibling = level[at ^ 1] if at ^ 1 < len(level) else None
            proof.append((at & 1, sibling))
        level = [sha(*level[i : i + 2]) for i in range(0, len(level), 2)]
        where = [at // 2 for at in where]
    return level[0], proofs


def plain_fold(leaf, proof):
    for right, sibling in proof:
        leaf = sha(leaf) if sibling is None else sha(sibling, leaf) if right else sha(leaf, sibling)
    return leaf


def plain_leaf(row, more=0):
    values = [row.doc_id, row.source, row.lang, None if row.n_chars is None else row.n_chars + more, row.text]
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_document_manifest_equals_plain_trees(spark, folder):
    groups = {}
    for r in sorted(rows_of(spark, folder, "documents"), key=lambda r: (r.doc_id, plain_leaf(r))):
        groups.setdefault(r.lang, []).append(r)
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_tree([plain_leaf(r) for r in groups[lang]]) for lang in langs}
    root, tops = plain_tree([trees[lang][0] for lang in langs])
    expected = []
    for lang, top in zip(langs, tops):
        for r, proof in zip(groups[lang], trees[lang][1]):
            whole = proof + top
            folded = plain_fold(plain_leaf(r, zlib.crc32(str(r.doc_id).encode()) % 7 == 0), whole)
            siblings = sha(*[s for _, s in whole if s])
            expected.append((r.doc_id, plain_leaf(r), trees[lang][0], root, siblings, folded, folded == root))
    found = jobs.document_manifest(spark, data_dir(folder)).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert {r.verified for r in found} == {True, False}


@pytest.mark.parametrize("n", [0, 1, 2, 5, 8, 9, 31])
def test_manifest_of_several_tiers_and_clashing_columns(spark, n):
    rows = [(None if k % 3 else "a", k, sha(str(k)), "clash") for k in range(n)]
    table = spark.createDataFrame(rows, "g string, k long, digest string, proof string")
    manifest = merkle_manifest.build_manifest(table, "g", ["k"], "digest", levels=2)
    parts = [[r[2] for r in rows if r[0] == g] for g in (None, "a")]
    expected = plain_tree([plain_tree(p)[0] for p in parts if p])[0] if n else None
    assert manifest.root == expected
    folded = manifest.leaves.select(merkle_manifest.fold_proof(manifest.leaves.digest, manifest.leaves.proof)).collect()
    assert len(folded) == n and all(r[0] == expected for r in folded)


def test_log_places_follow_from_numbers():
    for n in range(1, 20):
        leaves = [sha(str(k)) for k in range(n)]
        height = (n - 1).bit_length()
        log, level = merkle_manifest.write_log(leaves, height), leaves
        for h in range(height + 1):
            assert [log[merkle_manifest.place_in_log(h, j, n)] for j in range(len(level))] == level
            level = [sha(*level[i : i + 2]) for i in range(0, len(level), 2)]


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """Codes by Python integers: nested loops over parts, vectors and entries."""
    width = len(rows[0][1]) // parts
    cut = [[v[k * width : (k + 1) * width] for _, v in rows] for k in range(parts)]
    books = [c[:entries] for c in cut]

    def assign(part, book):
        scores = [[sum((a - b) ** 2 for a, b in zip(v, e)) for e in book] for v in part]
        return [(s.index(min(s)), min(s)) for s in scores]

    for _ in range(rounds):
        for k, part in enumerate(cut):
            members = {}
            for v, (code, _) in zip(part, assign(part, books[k])):
                members.setdefault(code, []).append(v)
            books[k] = [
                [sum(c) // len(c) for c in zip(*members[e])] if e in members else old for e, old in enumerate(books[k])
            ]
    found = [assign(part, book) for part, book in zip(cut, books)]
    codes = ["".join(f"{f[i][0]:02x}" for f in found) for i in range(len(rows))]
    return codes, [sum(f[i][1] for f in found) for i in range(len(rows))], books


def test_vector_codes_equal_plain_integers(spark):
    rows = [r for r in rows_of(spark, ODD, "embeddings") if r.embedding and None not in r.embedding]
    rows = [r for r in rows if all(map(math.isfinite, r.embedding))][:150]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    whole = table.select("vec_id", vector_codes.whole_components(F.col("embedding")).alias("v"))
    expected = sorted((r.vec_id, [math.floor(1024 * x) for x in r.embedding]) for r in rows)
    books = vector_codes.learn_codebooks(whole, "vec_id", "v", entries=16)
    codes, errors, plain = plain_codes(expected, entries=16)
    assert books.tolist() == plain
    found = vector_codes.encode_vectors(whole, "v", books).orderBy("vec_id", "v").collect()
    assert [(r.code, r.error) for r in found] == list(zip(codes, errors))


def test_compressed_embeddings(spark):
    found = jobs.compressed_embeddings(spark, data_dir(ODD)).collect()
    usable = [r for r in rows_of(spark, ODD, "embeddings") if r.embedding and None not in r.embedding]
    assert len(found) == len([r for r in usable if all(map(math.isfinite, r.embedding))])
    labels, totals = {r.vec_id: r.label for r in usable}, Counter()
    for r in found:
        totals[labels[r.vec_id]] += r.error
    assert all(r.label_error == totals[labels[r.vec_id]] for r in found)
    assert len({r.codebooks_sha256 for r in found}) == 1 and {len(r.code) for r in found} == {8}


def test_products_of_large_integers_are_exact():
    rng = np.random.default_rng(7)
    a, b = (rng.integers(-(1 << 28), 1 << 28, (n, 16)) for n in (30, 20))
    exact = [[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b] for u in a]
    assert vector_codes.exact_products(a, b).tolist() == exact


def test_vector_codes_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [None, [1.0, None, 0.0, 0.0], [nan] * 4, [inf] * 4, [0.5, -0.5, 0.0, -0.0001], [0.5, -0.5, 0.0, 0.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "code long, v array<double>")
    whole = table.select("code", vector_codes.whole_components(F.col("v")).alias("v"))
    assert [r.v for r in whole.orderBy("code").collect()] == [None] * 4 + [[512, -512, 0, -1], [512, -512, 0, 0]]
    kept = whole.where("v is not null").withColumnRenamed("code", "id")
    books = vector_codes.learn_codebooks(kept, "id", "v")
    found = vector_codes.encode_vectors(kept, "v", books).orderBy("id").collect()
    assert [(r.code, r.error) for r in found] == [("00000000", 0), ("00000001", 0)]
    none = kept.limit(0)
    assert vector_codes.encode_vectors(none, "v", vector_codes.learn_codebooks(none, "id", "v")).count() == 0
    large = spark.createDataFrame([(1, [1 << 40] * 4)], "id long, v array<long>")
    with pytest.raises(ValueError, match="too large"):
        vector_codes.learn_codebooks(large, "id", "v")


def plain_tokens(text):
    folded = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", folded), None]


def plain_discounts(counts):
    n = [sum(c == k for c in counts) for k in (1, 2, 3, 4)]
    if 0 in n:
        return lambda c: (0, 0.5, 1.0, 1.5)[min(c, 3)]
    y = n[0] / (n[0] + 2 * n[1])
    return lambda c: min(max(min(c, 3) - (min(c, 3) + 1) * y * n[min(c, 3)] / n[min(c, 3) - 1], 0), 3) if c else 0


def plain_model(texts):
    """A function from a pair of tokens to its probability, by the textbook formulas."""
    words, pairs = Counter(), Counter()
    for text in texts:
        tokens = plain_tokens(text)
        words.update(tokens)
        pairs.update(zip(["<start>\n", *tokens], tokens))
    firsts, followers, before = Counter(), {}, Counter(b for _, b in pairs)
    for (a, _), n in pairs.items():
        firsts[a] += n
        followers.setdefault(a, []).append(n)
    taken, spared = plain_discounts(pairs.values()), plain_discounts(before.values())
    spare = sum(map(spared, before.values())) / len(pairs)
    left = {a: sum(map(taken, counts)) for a, counts in followers.items()}

    def probability(a, b):
        alone = (before[b] - spared(before[b])) / len(pairs) + spare / (len(words) + 1)
        if a not in firsts:
            return alone
        return (pairs[a, b] - taken(pairs[a, b]) + left[a] * alone) / firsts[a]

    return words, probability


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_text_likelihoods_equal_plain_model(spark, folder):
    docs = rows_of(spark, folder, "documents")

    def held_out(r):
        return zlib.crc32(str(r.doc_id).encode()) % 7 == 2

    words, probability = plain_model([r.text for r in docs if not held_out(r)])
    total, expected = sum(words.values()), []
    for r in docs:
        tokens = plain_tokens(r.text)
        base = sum(math.log10((words[t] + 1) / (total + len(words) + 1)) for t in tokens)
        score = sum(math.log10(probability(a, b)) for a, b in zip(["<start>\n", *tokens], tokens))
        known = sum(t in words for t in tokens)
        expected.append((r.doc_id, held_out(r), len(tokens), known, total, round(base, 4), round(score, 4)))
    found = [(*r[:5], round(r.base_score, 4), round(r.score, 4)) for r in jobs.text_likelihoods(spark, data_dir(folder)).collect()]
    for a, b in zip(sorted(found, key=str), sorted(expected, key=str), strict=True):
        assert a[:5] == b[:5] and a[5:] == pytest.approx(b[5:], abs=2e-4)
    assert sum(r[6] for r in found if r[1]) > sum(r[5] for r in found if r[1])


def test_model_of_several_shards_and_repeated_texts(spark):
    texts = ["a b a c", "a b\tB", None, "", "x " * 500, "x y", "x y", "d e f g h i j k"]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, score string")
    model = language_model.learn_model(docs, new_work_dir(spark, "model"), shard_bytes=100)
    assert model.bits > 2
    _, probability = plain_model(texts)
    for r in language_model.score_texts(docs, model, ["text", "score"]).collect():
        tokens = plain_tokens(r.text)
        expected = sum(math.log10(probability(a, b)) for a, b in zip(["<start>\n", *tokens], tokens))
        assert r.score == pytest.approx(expected)


def test_language_model_of_nothing(spark):
    none = spark.createDataFrame([], "text string")
    model = language_model.learn_model(none, new_work_dir(spark, "model"))
    assert language_model.score_texts(none, model, []).count() == 0
    some = spark.createDataFrame([("a b",)], "text string")
    assert [tuple(r) for r in language_model.score_texts(some, model, []).collect()] == [(3, 0, 0.0, 0.0)]
    with pytest.raises(ValueError, match="memory-map"):
        language_model.learn_model(some, "hdfs://somewhere/model")
