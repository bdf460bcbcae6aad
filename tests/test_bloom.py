"""Tests for Bloom filters built with Spark and probed with NumPy."""

import subprocess
import sys

from pyspark.sql.functions import xxhash64

from margenta.operators.bloom import broadcast_filter, might_contain


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = broadcast_filter(spark.range(20_000).select(xxhash64("id")))
    matched_df = spark.range(120_000).filter(might_contain(bloom, xxhash64("id")))
    true_positives, false_positives = matched_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000 and false_positives < 500


def test_saturated_filter_respects_max_bytes_without_false_negatives(spark):
    bloom = broadcast_filter(spark.range(5000).select(xxhash64("id")), max_bytes=64)
    assert bloom.value.words.nbytes == 64
    assert (
        spark.range(5000).filter(might_contain(bloom, xxhash64("id"))).count() == 5000
    )


def test_broadcast_filter_unpickles_without_package_installed(spark, tmp_path):
    bloom = broadcast_filter(spark.range(1))
    code = (
        "import pickle, sys; sys.modules['margenta'] = None;"
        " assert pickle.load(open(sys.argv[1], 'rb')).words.any()"
    )
    subprocess.run([sys.executable, "-c", code, bloom._path], cwd=tmp_path, check=True)
