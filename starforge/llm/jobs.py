"""Named queries over a folder of tables, each a thin call of one operator of this subpackage.

Every function takes (spark, folder) and reads ``<folder>/<table>.parquet`` whole.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import (
    chat,
    decontamination,
    embedding_dedup,
    language_id,
    language_model,
    licenses,
    merkle_manifest,
    minhash_dedup,
    mixing,
    token_lengths,
    token_records,
    toxicity,
    vector_codes,
)
from starforge.session import materialise, new_work_dir

END_OF_DOCUMENT = 2
_HELD_OUT_OF_FOUR = 2


def byte_tokenizer() -> str:
    """The byte-level tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of all documents that no model learns from; a null id is not in it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == _HELD_OUT_OF_FOUR, F.lit(False))


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per token length, with what every context limit would keep and cut."""
    return token_lengths.length_histogram(_table(spark, folder, "documents"), byte_tokenizer())


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie inside passages of benchmark items, and of which."""
    found = decontamination.benchmark_hits(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"), ["doc_id"]
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
        "hit_chars",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources to their target weights takes from each document."""
    plan = mixing.plan_copies(_table(spark, folder, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once per participant, with that participant as the assistant."""
    return chat.rotate_perspectives(_table(spark, folder, "conversations"))


def token_record_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records, read the files back and report what each record holds."""
    return write_and_index(spark, _table(spark, folder, "documents")).select(
        "doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "length"
    )


def write_and_index(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token records in a new shared folder; return their stored index."""
    target = new_work_dir(spark, "token-records", lasting=True)
    token_records.write_records(docs, target, byte_tokenizer(), END_OF_DOCUMENT)
    index = materialise(token_records.index_records(spark, target), "token-index")
    return token_records.with_global_starts(index)


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding, how many others of its label are near copies, and the group they form."""
    return embedding_dedup.link_embeddings(_table(spark, folder, "embeddings"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its differences from the standard wording."""
    return licenses.find_notices(_table(spark, folder, "documents"))


def learning_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels that models may learn from."""
    return _table(spark, folder, "labels").where(~_held_out())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a lexicon learned from labels outside the held-out quarter."""
    docs = _table(spark, folder, "documents")
    lexicon = toxicity.learn_lexicon(docs, learning_labels(spark, folder))
    scored = toxicity.score_texts(docs, lexicon, ["doc_id"])
    predicted = (F.col("score") >= toxicity.CUTOFF).cast("int")
    return scored.select("doc_id", _held_out().alias("held_out"), "score", predicted.alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, and whether it is the one to keep."""
    return minhash_dedup.near_duplicates(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by a model learned outside the held-out quarter."""
    docs = _table(spark, folder, "documents")
    model = language_id.learn_languages(docs.where(~_held_out()))
    found = language_id.identify_languages(docs, model, ["doc_id"])
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle proof of every document, and whether it still leads to the root after some documents changed.

    A seventh of the documents, picked by a checksum of their ids, has one more character counted.
    """
    docs = _table(spark, folder, "documents")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))

    def digest(n_chars: Column) -> Column:
        return merkle_manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    rows = docs.select("lang", "doc_id", digest(F.col("n_chars")).alias("leaf"), digest(changed).alias("found_leaf"))
    manifest = merkle_manifest.build_manifest(rows, "lang", ["doc_id"], "leaf")
    folded = manifest.leaves.select(
        "doc_id", "leaf", "subroot", F.lit(manifest.root).cast("string").alias("root"),
        merkle_manifest.siblings_digest(F.col("proof")).alias("proof_sha256"),
        merkle_manifest.fold_proof(F.col("found_leaf"), F.col("proof")).alias("folded_root"),
    )
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding as one byte per part, with what the codes lose, also in total per label."""
    rows = _table(spark, folder, "embeddings").select(
        "vec_id", "label", vector_codes.whole_components(F.col("embedding")).alias("components")
    )
    rows = materialise(rows.where(F.col("components").isNotNull()), "vector-components")
    books = vector_codes.learn_codebooks(rows, "vec_id", "components")
    coded = materialise(vector_codes.encode_vectors(rows, "components", books).drop("components"), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, coded["label"].eqNullSafe(labels["of_label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a language model learned from six sevenths of the documents finds each document."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = language_model.learn_model(docs.where(~held_out), new_work_dir(spark, "language-model"))
    scored = language_model.score_texts(docs, model, ["doc_id"])
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
