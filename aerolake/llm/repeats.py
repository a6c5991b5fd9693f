"""Find duplicates in a large collection of mostly unique 64-bit keys, using only the DataFrame API.

Counting by key costs one shuffled row and two hash-table entries per key, even though nearly all are unique.
Instead, keys are shuffled as one array per task and bucket, and each bucket is sorted to make duplicates adjacent.
A hot key would skew its bucket, so keys that are already duplicated within a sample are handled separately.
Sampling only determines how a key is processed: every key is read, and the result is exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, pmod, sort_array, xxhash64

from aerolake.llm.frames import Workspace, broadcast_if_small
from aerolake.session import default_settings

_BUCKET_KEYS = 1 << 17
_SAMPLING_FACTOR = 256


def find_duplicate_keys(
    postings: DataFrame, size: int, workspace: Workspace
) -> DataFrame:
    """Return each non-null ``key`` that occurs more than once in ``postings``.

    ``postings`` has ``node`` and ``key`` columns, and ``size`` is its approximate row count. Sampling is
    by ``node``, so a single node should not contain many copies of the same key.
    """
    postings = postings.filter("key IS NOT NULL")
    sample = postings.filter(pmod(xxhash64("node"), lit(_SAMPLING_FACTOR)) == 0)
    hot_keys = workspace.store(
        sample.groupBy("key").count().filter("count > 1").select("key")
    )
    buckets = size // _BUCKET_KEYS + 1
    bucketed = _sorted_buckets(
        postings.join(broadcast_if_small(hot_keys), "key", "left_anti"), buckets
    )
    # Keep only the second key in each run of equal keys. A non-outer explode would add a filter that repeats the sort.
    exploded = bucketed.selectExpr("keys", "posexplode_outer(keys) AS (at, key)")
    duplicates = exploded.filter(
        "key = get(keys, at - 1) AND NOT key <=> get(keys, at - 2)"
    ).select("key")
    # Avoid the sort-based aggregation fallback. Each task then holds all its buckets in memory, so keep splits small.
    settings = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(buckets + 1),
        "spark.sql.files.maxPartitionBytes": "16m",
    }
    with default_settings(postings.sparkSession, settings):
        return workspace.store(duplicates).union(hot_keys)


def _sorted_buckets(postings: DataFrame, buckets: int) -> DataFrame:
    bucket = pmod(F.hash("key"), lit(buckets))
    return postings.groupBy(bucket.alias("bucket")).agg(
        sort_array(collect_list("key")).alias("keys")
    )
