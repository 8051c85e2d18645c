"""Mixing, chat, embeddings, near-duplicates, licences and components against plain versions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from starforge.llm import chat, embedding_dedup, jobs, licenses, minhash_dedup, mixing
from starforge.llm.components import components
from tests.conftest import data_dir

SMALL, ODD = "sf0.01", "odd"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def documents(spark, folder):
    return spark.read.parquet(f"{data_dir(folder)}/documents.parquet")


def roots(nodes, links):
    """Smallest reachable node of each node, by plain union-find."""
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_paths_stars_and_nothing(spark):
    path = [(k, k + 1) for k in range(100, 140)]
    star = [(7, k) for k in range(200, 260)]
    rows = [*path, *star, (5, 5), (9, 8), (9, 8), (8, 9), (None, 3)]
    found = components(spark.createDataFrame(rows, "a long, b long")).collect()
    real = [(a, b) for a, b in rows if a != b and a is not None]
    assert {r.node: r.component for r in found} == roots({n for e in real for n in e}, real)
    assert len(found) == len({r.node for r in found})
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_targets(sizes, weights=(5, 2, 1), volume=1.5, most=2):
    """Share by weight, cut what exceeds the limit, share the excess again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode("utf-32-be")) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), volume * sum(sizes.values())
    open_ = set(names)
    while left > 1e-6 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0, target[s] - most * sizes[s]) for s in open_)
        for s in list(open_):
            if target[s] >= most * sizes[s]:
                target[s] = most * sizes[s]
                open_.remove(s)
    return target


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_source_mix(spark, folder):
    docs = {r.doc_id: r for r in documents(spark, folder).collect()}
    found = jobs.source_mix(spark, data_dir(folder)).collect()
    assert len(found) == len(docs)
    assert sorted(found) == sorted(jobs.source_mix(spark, data_dir(folder)).collect())
    sizes, taken, largest = Counter(), Counter(), Counter()
    for r in found:
        doc = docs[r.doc_id]
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", doc.text or ""))
        assert r.taken in (0, r.size, 2 * r.size)
        sizes[doc.source] += r.size
        taken[doc.source] += r.taken
        largest[doc.source] = max(largest[doc.source], r.size)
    targets = plain_targets(dict(sizes))
    for r in found:
        assert r.source_size == sizes[docs[r.doc_id].source]
        assert r.target == pytest.approx(targets[docs[r.doc_id].source])
    assert sum(taken.values()) == pytest.approx(sum(targets.values()), rel=0.1)
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 0.05 * target + largest[source] / 2


def test_mix_repeats_rows_and_copes_with_odd_sources(spark):
    rows = [(k, "four words are here", None if k % 5 == 0 else f"s{k % 3}", "clash") for k in range(600)]
    rows += [(600, None, "empty", "clash"), (None, "", "empty", "clash"), (1, "four words are here", "s1", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    plan = {(r.doc_id, r.copies) for r in mixing.plan_copies(docs).collect()}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    copies = Counter(r.doc_id for r in mixed.collect())
    assert all(copies[k] == (n * 2 if k == 1 else n) for k, n in plan if n)
    assert mixing.mix(docs.limit(0)).count() == 0
    all_kept = mixing.mix(docs.where("source is null"), volume=5.0)
    assert all_kept.count() == 2 * docs.where("source is null").count()


def test_chat_perspectives(spark):
    # A made-up conversation of three speakers with a system turn, odd rows and a marker in a text.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", "Hello"), (1, 3, None, None),
        (1, 3, None, None), (2, 0, "system", "alone"), (None, 5, "ann", "no id"), (3, None, "bob", ""),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, part string")
    found = {(r.conversation, r.perspective): r for r in chat.rotate_perspectives(turns).collect()}
    assert set(found) == {(1, "ann"), (1, "bob"), (1, "unknown"), (None, "ann"), (3, "bob")}
    ann = found[1, "ann"]
    assert ann.rendered == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi < |im_end|><|im_end|>\n"
        "<|im_start|>user name=bob\nHello<|im_end|>\n" + 2 * "<|im_start|>user name=unknown\n<|im_end|>\n"
    )
    assert [ann.rendered[m.start : m.end] for m in ann.masks] == ["Hi < |im_end|><|im_end|>"]
    assert found[1, "unknown"].trained_turns == 2
    parts = chat.rotate_perspectives(turns, part_turns=2).where("conversation = 1 and perspective = 'ann'")
    assert "".join(r.rendered for r in parts.orderBy("part").collect()) == ann.rendered
    assert chat.rotate_perspectives(turns.limit(0)).count() == 0


def plain_links(rows, threshold=0.98):
    usable = [(r.vec_id, r.label, np.array(r.embedding, float)) for r in rows
              if r.embedding and r.label is not None and None not in r.embedding]
    usable = [(k, lab, v / np.linalg.norm(v)) for k, lab, v in usable if np.isfinite(v).all() and v.any()]
    return [(a, b) for k, (a, la, va) in enumerate(usable) for b, lb, vb in usable[k + 1 :]
            if la == lb and len(va) == len(vb) and va @ vb >= threshold]


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_embedding_links_equal_all_pairs(spark, folder):
    rows = spark.read.parquet(f"{data_dir(folder)}/embeddings.parquet").collect()
    links = plain_links(rows)
    counts, groups = Counter(n for e in links for n in e), roots([r.vec_id for r in rows], links)
    found = jobs.embedding_links(spark, data_dir(folder)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        n: (counts[n], g, g == n) for n, g in groups.items()
    }


def test_embedding_links_across_tiles_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 24))
    near = [b + rng.normal(size=24) * s for b in base for s in (0, 0, 0.02, 0.08, 0.1, 0.12, 0.14, 0.4)]
    rows = [(k, [float(x) for x in v], k % 2, "x") for k, v in enumerate(near)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [1.0, 0.0], [2.0, -0.0], [float("inf")] * 24]
    rows += [(1000 + k, v, 0, "x") for k, v in enumerate(odd)] + [(2000, rows[0][1], None, "x"), (2001, rows[1][1], None, "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, n_links string")
    links = plain_links(vectors.collect())
    counts, groups = Counter(n for e in links for n in e), roots([r[0] for r in rows], links)
    for tile in (7, 4096):
        found = embedding_dedup.link_embeddings(vectors, tile_rows=tile).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {n: (counts[n], g) for n, g in groups.items()}
    assert embedding_dedup.link_embeddings(vectors.limit(0)).count() == 0


def runs(text):
    """Runs of five words with their counts; a shorter text is one run."""
    own = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return Counter(tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))) if own else Counter()


def plain_groups(docs, threshold=0.8):
    bags = {k: runs(t) for k, t in docs.items()}
    places = defaultdict(set)
    for k, bag in bags.items():
        for run in bag:
            places[run].add(k)
    pairs = {(a, b) for ks in places.values() for a in ks for b in ks if a < b}
    similar = [(a, b) for a, b in pairs if (bags[a] & bags[b]).total() >= threshold * (bags[a] | bags[b]).total()]
    return roots(list(docs), similar)


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_near_duplicates_equal_all_pairs(spark, folder):
    expected = plain_groups({r.doc_id: r.text for r in documents(spark, folder).collect()})
    found = jobs.near_duplicate_groups(spark, data_dir(folder)).collect()
    assert len(set(expected.values())) < len(expected)
    assert {r.doc_id: (r.group_id, r.kept) for r in found} == {k: (g, g == k) for k, g in expected.items()}


def test_near_duplicates_of_large_groups_and_odd_rows(spark):
    # Made-up copies: each changes other words of one text, so many pairs of copies are not similar.
    rng = np.random.default_rng(5)
    base = [f"w{k}" for k in range(120)]
    copies = []
    for _ in range(60):
        own = list(base)
        for at in rng.integers(0, 120, rng.integers(1, 5)):
            own[at] = f"x{rng.integers(1e9)}"
        copies.append(" ".join(own))
    texts = copies + [None, "", "..", "..", "two words", "Two, words!", "two words more", "a a a a a a a a a a", "a a a a a a"]
    rows = [(k, t, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, group_id string")
    expected = plain_groups(dict(enumerate(texts)))
    for tile in (8, 512):
        found = minhash_dedup.near_duplicates(docs, tile_documents=tile).collect()
        assert {r.doc_id: r.group_id for r in found} == expected
    more = docs.union(docs).union(spark.createDataFrame([(None, "two words", "x")], docs.schema))
    kept = minhash_dedup.drop_near_duplicates(more)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(expected.values()))
    assert kept.where("doc_id is null").count() == 1
    assert minhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_earliest_darts_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    shared, own = rng.integers(1, 1 << 60, 700), rng.integers(1, 1 << 60, 300)
    units = np.r_[shared, own, shared].astype(np.uint64)
    one, two = minhash_dedup._earliest(units, np.array([1000, 700]), 4000)
    assert np.isfinite(one).all() and abs((one == two).mean() - 0.7) < 0.03


def test_license_notices_in_documents(spark):
    lines = {name: text for name, text in licenses.NOTICES.items()}
    expected = Counter(
        (r.doc_id, name) for r in documents(spark, SMALL).collect() for name, line in lines.items()
        for _ in range((r.text or "").count(line))
    )
    found = jobs.license_notices(spark, data_dir(SMALL)).collect()
    assert expected and Counter((r.doc_id, r.license) for r in found if not r.n_different) == expected


def test_license_wording_and_odd_rows(spark):
    # Made-up texts around real notices: changed words, a wrapped notice, two in a row, none.
    mit = licenses.NOTICES["MIT-text"]
    texts = [
        "Intro. " + mit.replace("free of charge", "free of cost").replace(" to any", "\nto any") + " more",
        "Released under the MIT License. Licensed under CC BY-NC 4.0. " * 300,
        "He lost his driving license in May and never got it back from them.", None, "", "license",
    ]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, license string")
    found = licenses.find_notices(docs).orderBy("doc_id", "start").collect()
    assert (found[0].license, found[0].different) == ("MIT-text", ["-charge", "+cost"])
    assert texts[0][found[0].start : found[0].end].startswith("Permission is hereby")
    assert Counter(r.license for r in found[1:]) == {"MIT": 300, "CC-BY-NC-4.0": 300}
    assert licenses.find_notices(docs.limit(0)).count() == 0


def test_license_names_are_right_or_absent():
    # Made-up sentences around real licence names.
    templates = tuple(licenses.NOTICES.items())
    expected = {
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
        "Licensed under CC BY 2.5.": [],
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.":
            ["CC-BY-NC-4.0-text"],
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.":
            ["CC-BY-ND-4.0-text"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        "This work is licensed under the GNU Library General Public License, version 2.": [],
        "Licensed under the Apache License, Version 1.1.": ["Apache-1.1"],
        "Licensed under the Apache License, Version 1.0.": [],
        "It is licensed under the BSD 3-Clause License.": ["BSD-3-Clause"],
        "It is licensed under the ISC License.": ["ISC"],
        "Released under the MIT License. Licensed under the Apache License, Version 2.0. Licensed under CC BY-SA 4.0.":
            ["MIT", "Apache-2.0", "CC-BY-SA-4.0"],
    }
    found = {text: [n["license"] for n in licenses.notices(text, templates)] for text in expected}
    assert found == expected
    for name, text in templates:
        around = f"The authors wrote this page in May. {text} The rest of the page follows here."
        assert [(n["license"], n["n_different"]) for n in licenses.notices(around, templates)] == [(name, 0)]
