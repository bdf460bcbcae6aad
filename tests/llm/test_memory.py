"""Tests for the stages' memory usage outside the JVM heap, which can accumulate across jobs."""

import multiprocessing
import re
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from margenta.llm.corpus import use_small_batches
from margenta.llm.tokenizing import ChunkEncoder, broadcast_vocabulary
from tests.llm.samples import documents

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_limits_arrow_batch_size(spark, empty_corpus, name):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    dict(corpus_pipeline.STAGES)[name](spark, documents(spark, []), empty_corpus)
    texts_df = spark.range(0, 2000, 1, 1).selectExpr("rpad(id, 10000, ' word') AS text")
    assert (
        max(
            row.size
            for row in texts_df.mapInArrow(get_batch_sizes, "size long").collect()
        )
        < 5 * 2**20
    )


def test_existing_session_batch_limit_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "12345")
    use_small_batches(session)
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "12345"


def resident_after_each_encoder(vocabulary) -> list[int]:
    # Build synthetic words from random letters so that no word repeats.
    letters = np.random.default_rng(0).integers(
        ord("a"), ord("z"), (12_000, 24), np.uint8
    )
    letters[:, 0] = ord(" ")
    rss_mb = []
    for _ in range(12):
        ChunkEncoder(*vocabulary).encode(pa.array([letters.tobytes().decode()]))
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        status = Path("/proc/self/status").read_text()
        rss_mb.append(int(re.search(r"VmRSS:\s+(\d+)", status)[1]) // 1024)
    return rss_mb


def test_worker_does_not_leak_memory_across_encoders(spark):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        future = pool.submit(
            resident_after_each_encoder, broadcast_vocabulary(spark).value
        )
        rss_mb = future.result()
    assert min(rss_mb[-2:]) - max(rss_mb[:2]) < 25, rss_mb
