"""Tests for duplicate key detection, compared against exact key counts."""

import random
from collections import Counter

import pyarrow as pa

from aerolake.llm import repeats
from aerolake.llm.frames import Workspace
from tests.compare import assert_same_rows
from tests.llm.builders import table


def test_duplicate_keys_are_exact_and_hot_key_does_not_skew_buckets(spark, monkeypatch):
    rng = random.Random(12)
    original_sorted_buckets = repeats._sorted_buckets
    bucket_sizes = []
    keys = (
        [rng.randrange(-3_000, 3_000) for _ in range(3_000)]
        + [7] * 20_000
        + [None, -(2**63), 2**63 - 1] * 2
    )

    def record_bucket_sizes(*args):
        buckets_df = original_sorted_buckets(*args)
        bucket_sizes.extend(
            size for (size,) in buckets_df.selectExpr("size(keys)").collect()
        )
        return buckets_df

    monkeypatch.setattr(repeats, "_BUCKET_KEYS", 100)
    monkeypatch.setattr(repeats, "_sorted_buckets", record_bucket_sizes)
    postings_df = table(spark, enumerate(keys), node=pa.int64(), key=pa.int64())
    original_conf = spark.conf.getAll
    expected = [
        (key,) for key, count in Counter(keys).items() if key is not None and count > 1
    ]
    with Workspace(spark) as workspace:
        assert_same_rows(
            repeats.find_duplicate_keys(postings_df, len(keys), workspace), expected
        )
    assert len(bucket_sizes) > 200 and max(bucket_sizes) < 100
    assert spark.conf.getAll == original_conf
