"""The corpus pipeline: every stage keeps clean rows, whatever other columns they have."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from starforge.llm import jobs, token_records
from starforge.session import checkpoint_root
from starforge.sources import fs
from tests.conftest import data_dir


def test_stages_keep_the_columns_and_clean_documents(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("score", F.lit("clash")).withColumn(
        "n_hit", F.lit("clash")
    )
    n = docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and kept.where("score = 'clash' and n_hit = 'clash'").count() > 0.8 * n, name
        assert stage(spark, docs.limit(0), folder).count() == 0, name


def test_a_run_keeps_only_its_result_and_the_record_files(spark):
    folder = data_dir("sf0.001")
    work = f"{checkpoint_root(spark)}/work"
    before = set(fs.list_dirs(spark, work))
    rows = corpus_pipeline.run(spark, folder).collect()
    made = sorted(n.rsplit("-", 1)[0] for n in set(fs.list_dirs(spark, work)) - before)
    assert made == ["token-records", "token-records"]  # the files, and the index that the run returns
    for r in rows[:: max(1, len(rows) // 20)]:
        with open(r.file.removeprefix("file:"), "rb") as file:
            file.seek(r.offset)
            doc_id, ids, _ = token_records.read_record(file.read(r.length))
        assert (doc_id, len(ids), ids[-1]) == (r.doc_id, r.n_tokens, jobs.END_OF_DOCUMENT)
    assert sum(r.n_tokens for r in rows) == max(r.start + r.n_tokens for r in rows)
