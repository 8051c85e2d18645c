"""Token lengths, decontamination, token records, languages and toxicity against plain versions."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm import decontamination, jobs, language_id, token_lengths, token_records, toxicity
from starforge.llm.tokens import WordEncoder
from starforge.session import new_work_dir
from tests.conftest import data_dir

SMALL, ODD = "sf0.01", "odd"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Made up for the tests: white space, signs and scripts that tokenizers split in special ways.
ODD_TEXTS = [
    None, "", " ", "\n", "a", "two  spaces", "three   spaces  \n x", "tab\tand \n line \n\n ends ", "it's we're 'tis 's",
    "<|endoftext|> in a text", "naïve Straße ñandú 漢字 🙂", "x" * 5000, "word " * 3000, "\x00nul", "1234567 89.5%",
]


def documents(spark, folder):
    return spark.read.parquet(f"{data_dir(folder)}/documents.parquet")


def table(spark, rows, schema="doc_id long, text string, n_words string"):
    return spark.createDataFrame([(k, t, "clash") for k, t in enumerate(rows)], schema)


@pytest.fixture(scope="module")
def tokenizer():
    whole = Tokenizer.from_file(jobs.byte_tokenizer())
    whole.encode_special_tokens = True
    return whole


def test_word_encoder_equals_whole_text_encoding(spark, tokenizer):
    texts = [t or "" for t in ODD_TEXTS] + [r.text or "" for r in documents(spark, ODD).limit(200).collect()]
    found = WordEncoder(jobs.byte_tokenizer()).encode(texts)
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, "<u2").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_word_encoder_splits_white_space_like_the_tokenizer(tokenizer):
    parts = ["a", "é", "'s", "7", "\n", " ", "\t"]
    texts = ["".join(t) for n in range(1, 6) for t in product(parts, repeat=n)]
    texts += ["a\n\nb", "a \nb", "a\n\n\nb c", "é\n\nb c", "a b\n\n ", "a\n \nb"]
    for text, ids in zip(texts, WordEncoder(jobs.byte_tokenizer()).encode(texts)):
        assert np.frombuffer(ids, "<u2").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_length_histogram_answers_every_limit(spark, tokenizer):
    docs = documents(spark, SMALL)
    lengths = [len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()]
    histogram = jobs.token_length_histogram(spark, data_dir(SMALL)).cache()
    for r in histogram.collect():
        n = r.n_tokens
        assert r.documents == lengths.count(n)
        assert r.longer_documents == sum(x > n for x in lengths)
        assert r.longer_tokens == sum(x for x in lengths if x > n)
        assert r.truncated_tokens == sum(min(x, n) for x in lengths)
    limits = token_lengths.at_limits(histogram, [0, 777, 10**9]).collect()
    assert [(r.cut_documents, r.tokens) for r in limits] == [
        (sum(x > k for x in lengths), sum(min(x, k) for x in lengths)) for k in (0, 777, 10**9)
    ]
    ordered = sorted(lengths)
    assert [r.n_tokens for r in token_lengths.quantiles(histogram, [0.5, 1.0]).collect()] == [ordered[499], ordered[-1]]


def test_length_histogram_of_odd_and_empty_tables(spark):
    found = token_lengths.length_histogram(table(spark, ODD_TEXTS), jobs.byte_tokenizer()).collect()
    assert sum(r.documents for r in found) == len(ODD_TEXTS)
    assert {r.n_tokens: r.documents for r in found}[0] == 2
    assert token_lengths.length_histogram(table(spark, []), jobs.byte_tokenizer()).count() == 0


def plain_hits(text, items, window=13):
    """Every place of every window, found word by word."""
    lower = lambda t: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, names = lower(text), set(), set()
    for name, item in items:
        item = lower(item)
        for k in range(max(1, len(item) - window + 1) if item else 0):
            part = item[k : k + window]
            for at in range(len(own) - len(part) + 1):
                if own[at] == part[0] and own[at : at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    names.add(str(name))
    return len(own), hit, sorted(names)


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_contamination_equals_word_by_word_search(spark, folder):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{data_dir(folder)}/benchmark.parquet").collect()]
    found = {r.doc_id: r for r in jobs.benchmark_contamination(spark, data_dir(folder)).collect()}
    docs = documents(spark, folder).collect()
    assert len(found) == len(docs)
    assert any(r.contaminated for r in found.values())
    for doc in docs[::2]:
        n, hit, names = plain_hits(doc.text, items)
        r = found[doc.doc_id]
        assert (r.n_words, r.n_hit, r.n_items) == (n, len(hit), len(names))
        assert r.items_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= n)


def test_contamination_offsets_blocks_and_odd_rows(spark):
    # Made-up passages: one long item, one short one, one repeated under another id, odd ones.
    long = "Äpfel one two three four five six seven eight nine ten eleven twelve thirteen"
    items = spark.createDataFrame(
        [(1, long), (2, "Short  Question?"), (3, "short question"), (4, None), (5, " .,- "), (None, "nameless item")],
        "item_id long, text string",
    )
    texts = [f"Ünïcode first: {long.upper().replace('ÄPFEL', 'Äpfel')}! short-QUESTION", None, "", "...", "a nameless item",
             "short", f"{long} {long}"]
    docs = table(spark, texts).unionByName(table(spark, texts[:1]))
    one = decontamination.benchmark_hits(docs, items, ["doc_id", "n_words"]).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in one] == [
        (18, 16, ["1", "2", "3"]), (18, 16, ["1", "2", "3"]), (0, 0, []), (0, 0, []), (0, 0, []), (3, 2, []), (1, 0, []),
        (28, 28, ["1"]),
    ]
    spans = [texts[0][s.start : s.end] for s in one[0].hit_chars]
    assert spans == [texts[0][len("Ünïcode first: ") :]]
    many = decontamination.benchmark_hits(docs, items, ["doc_id"], block_bytes=40).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in many] == [(r.n_words, r.n_hit, r["items"]) for r in one]
    assert decontamination.benchmark_hits(table(spark, []), items, ["doc_id"]).count() == 0
    assert {r.n_hit for r in decontamination.benchmark_hits(docs, items.limit(0), ["doc_id"]).collect()} == {0}


@pytest.mark.parametrize("window", [1, 2, 5, 8, 13])
def test_passages_of_few_different_words_equal_word_by_word_search(window):
    rng = np.random.default_rng(window)
    line = lambda n: " ".join(rng.choice(["a", "b", "à", "Å"], n, p=[0.85, 0.05, 0.05, 0.05]))
    items = [(str(k % 30), line(int(rng.integers(0, 3 * window)))) for k in range(40)]
    passages = decontamination.Passages(items, window)
    for _ in range(60):
        words = line(int(rng.integers(1, 60))).split(" ")
        hit, names = set(), set()
        for name, text in items:
            own = text.split()
            for k in range(max(1, len(own) - window + 1) if own else 0):
                part = own[k : k + window]
                for at in range(len(words) - len(part) + 1):
                    if words[at : at + len(part)] == part:
                        hit |= set(range(at, at + len(part)))
                        names.add(name)
        joined, n = decontamination._joined(" ".join(words).encode())
        inside, found = passages.find(joined, n)
        assert (set(np.flatnonzero(inside).tolist()), found) == (hit, names)


def test_large_benchmark_is_one_pass(spark):
    items = spark.range(20_000).select(
        F.col("id").alias("item_id"),
        F.concat_ws(" ", *[F.hex(F.xxhash64("id", F.lit(k))) for k in range(12)]).alias("text"),
    )
    assert items.agg(F.sum(F.length("text"))).first()[0] > 3 << 20
    docs = items.where("item_id % 1000 = 7").select(F.col("item_id").alias("doc_id"), F.concat(F.lit("So: "), "text").alias("text"))
    found = decontamination.benchmark_hits(docs, items, ["doc_id"])
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert [(r.n_hit, r["items"]) for r in found.collect()] == [(12, [str(k)]) for k in range(7, 20_000, 1000)]


def test_token_records_round_trip(spark, tokenizer):
    expected, start = {}, 0
    for doc in sorted(documents(spark, SMALL).collect(), key=lambda d: d.doc_id):
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [2]
        expected[doc.doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    found = jobs.token_record_files(spark, data_dir(SMALL)).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in found} == expected
    r = found[len(found) // 2]
    with open(r.file.removeprefix("file:"), "rb") as file:  # one record alone, as a shuffled reader takes it
        file.seek(r.offset)
        doc_id, ids, after = token_records.read_record(file.read(r.length))
    assert (doc_id, len(ids), after) == (r.doc_id, r.n_tokens, r.length)


def test_token_records_of_odd_rows_many_files_and_damage(spark, tokenizer):
    docs = table(spark, ODD_TEXTS).unionByName(table(spark, ODD_TEXTS)).union(
        spark.createDataFrame([(None, "no id", "")], "doc_id long, text string, n_words string")
    )
    folder = new_work_dir(spark, "records")
    token_records.write_records(docs, folder, jobs.byte_tokenizer(), 2, file_bytes=4000)
    found = token_records.with_global_starts(token_records.index_records(spark, folder)).orderBy("start").collect()
    assert len(found) == 2 * len(ODD_TEXTS) + 1 and len({r.file for r in found}) > 2
    assert [r.doc_id for r in found] == sorted(r.doc_id for r in found)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    record = bytearray(token_records.frame(7, b"\1\0\2\0", 2) + b"\n")
    assert token_records.read_record(record)[1].tolist() == [1, 2]
    record[21] ^= 1
    with pytest.raises(ValueError):
        token_records.read_record(record)
    empty = new_work_dir(spark, "records")
    token_records.write_records(table(spark, []), empty, jobs.byte_tokenizer(), 2)
    assert token_records.index_records(spark, empty).count() == 0


def test_languages_of_held_out_documents(spark):
    truth = {r.doc_id: r.lang for r in documents(spark, SMALL).collect()}
    found = [r for r in jobs.document_languages(spark, data_dir(SMALL)).collect() if r.held_out]
    assert len(found) == sum(zlib.crc32(str(k).encode()) % 4 == 2 for k in truth)
    right = sum(r.lang_pred == truth[r.doc_id] for r in found if truth[r.doc_id])
    assert right >= 0.97 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_languages_of_odd_rows(spark):
    model = language_id.learn_languages(documents(spark, SMALL))
    found = language_id.identify_languages(table(spark, ODD_TEXTS), model, ["doc_id", "n_words"]).orderBy("doc_id").collect()
    unknown = {k for k, t in enumerate(ODD_TEXTS) if not any(c.isalpha() for c in t or "")}
    assert {r.doc_id for r in found if r.lang_pred == "und"} == unknown
    alone = [language_id.identify_languages(table(spark, [t]), model, []).first() for t in ODD_TEXTS[4:7]]
    assert [(r.lang_pred, r.score) for r in alone] == [(r.lang_pred, r.score) for r in found[4:7]]
    nothing = language_id.learn_languages(documents(spark, SMALL).limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(table(spark, ["text"]), nothing, []).collect()} == {"und"}


def test_toxicity_of_held_out_documents(spark):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet").collect()}
    found = [r for r in jobs.toxicity_scores(spark, data_dir("sf0.1")).collect() if r.held_out and r.doc_id in labels]
    toxic = [r.predicted for r in found if labels[r.doc_id] == 1]
    clean = [r.predicted for r in found if labels[r.doc_id] == 0]
    assert sum(toxic) >= 0.9 * len(toxic)
    assert sum(clean) <= 0.02 * len(clean)


def test_toxicity_depends_little_on_the_size_of_the_sample(spark):
    docs = documents(spark, SMALL)
    labels = jobs.learning_labels(spark, data_dir(SMALL))
    scores = [
        toxicity.learn_lexicon(docs, labels, per_class=n).probability(0.0) for n in (toxicity.SAMPLE_PER_CLASS, 150)
    ]
    assert max(scores) < 0.1 and abs(scores[0] - scores[1]) < 0.05


def test_lexicon_folds_disguises_and_heeds_exceptions(spark):
    # A made-up lexicon: disguised spellings count, exception phrases do not.
    lexicon = toxicity.Lexicon({toxicity.fold("idiot").strip(): 9.0, "foo": 5.0}, frozenset(["foo flghters"]), 2.0, -3.0)
    texts = ["You 1di0t", "an ІDІОТ", "kidiot", "Foo Fighters play", "foo", None, "", "clean words"]
    found = toxicity.score_texts(table(spark, texts), lexicon, ["doc_id", "n_words"]).orderBy("doc_id").collect()
    assert [r.score > 0.3 for r in found] == [True, True, False, False, True, False, False, False]
    assert toxicity.score_texts(table(spark, []), lexicon, ["doc_id"]).count() == 0
    nothing = toxicity.learn_lexicon(table(spark, texts), spark.createDataFrame([], "doc_id long, toxic int"))
    assert not nothing.weights
    assert toxicity.score_texts(table(spark, texts), nothing, []).where(F.col("score") >= 0.3).count() == 0


def test_tokenizer_folder_is_a_setting():
    assert jobs.byte_tokenizer().startswith(os.environ["TOKENIZER_DIR"])
