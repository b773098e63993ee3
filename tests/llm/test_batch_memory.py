"""Memory of the corpus stages is bounded by parts of a batch, and batches by their size."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from moodweave.llm import near_duplicates
from moodweave.session import BATCH_BYTES_CONF


@pytest.mark.parametrize("make", [near_duplicates._signatures, near_duplicates._packed_sets])
def test_shingle_sets_of_a_batch_are_not_held_together(spark, make):
    """Made-up texts of 4,000 words each."""
    work = make(5).func

    def peak(n):
        texts = pa.array([" ".join(f"w{i}x{j}" for j in range(4000)) for i in range(n)])
        tracemalloc.start()
        try:
            assert len(work(texts)) == n
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    few, many = [peak(n) for n in (80, 80, 320)][1:]  # the first call fills tables that are kept
    assert many < 1.5 * few


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_known_languages, corpus_pipeline.drop_benchmark_leaks])
def test_stages_hand_over_long_texts_in_small_batches(spark, tmp_path, stage):
    """Made-up texts of 100,000 characters each."""
    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts), pa.int64())

    spark.conf.unset(BATCH_BYTES_CONF)
    spark.createDataFrame([("b1", "no text holds this item")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.range(0, 200, 1, 1).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.repeat(F.lit("long text "), 10_000).alias("text"))
    kept = stage(spark, docs, str(tmp_path))
    sizes = [row[0] for row in kept.select(batch_bytes("text")).collect()]
    assert len(sizes) == 200 and max(sizes) < 8_000_000
