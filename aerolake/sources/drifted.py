"""Read Parquet directories with schema drift, where column types differ between files."""

from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, md5, regexp_replace

from aerolake.concurrency import map_concurrently
from aerolake.sources.files import escape_glob_paths
from aerolake.sources.scratch import materialize


def read_by_schema(spark: SparkSession, path: str) -> list[DataFrame]:
    """Return one DataFrame per group of schema-compatible files, preserving their column types.

    A writer that infers types may store a column as an integer in one file and as a double in another,
    and no single schema can read both. Grouping the files only requires reading their footers.
    """
    try:
        return [spark.read.option("mergeSchema", True).parquet(path)]
    except Exception as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    listing_df = spark.read.load(path, "binaryFile", pathGlobFilter="*.parquet")
    files = listing_df.select(
        "path", regexp_replace("_metadata.file_path", "^s3a:", "s3:").alias("uri")
    )
    fingerprint_schemas = (
        _fingerprint_schemas_on_executors
        if _arrow_reaches(files.first().uri)
        else _fingerprint_schemas_per_file
    )
    paths_by_schema = defaultdict(list)
    for fingerprint, source_path in sorted(fingerprint_schemas(files)):
        paths_by_schema[fingerprint].append(source_path)
    return [
        spark.read.option("basePath", path).parquet(*escape_glob_paths(paths))
        for paths in paths_by_schema.values()
    ]


def _arrow_reaches(uri: str) -> bool:
    try:
        filesystem, path = FileSystem.from_uri(uri)
        return filesystem.get_file_info(path).is_file
    except (OSError, pa.ArrowException):
        return False


def _fingerprint_schemas_on_executors(files: DataFrame) -> Iterable[tuple[str, str]]:
    """Return a (schema hash, path) pair per file, or per directory if all its files share a schema."""

    @arrow_udf("string")
    def read_footer_schemas(uris: pa.Array) -> pa.Array:
        locations = map(FileSystem.from_uri, uris.to_pylist())
        schemas = (
            pq.read_schema(path, filesystem=filesystem)
            for filesystem, path in locations
        )
        return pa.array(
            [schema.to_string(show_schema_metadata=False) for schema in schemas],
            pa.string(),
        )

    folder_col = regexp_replace("path", "/[^/]*$", "").alias("folder")
    fingerprints_df = materialize(
        files.select(
            "path", folder_col, md5(read_footer_schemas("uri")).alias("layout")
        )
    )
    folders_df = fingerprints_df.groupBy("folder").agg(
        (F.min("layout") == F.max("layout")).alias("uniform")
    )
    return (
        fingerprints_df.join(folders_df, "folder")
        .selectExpr("layout", "IF(uniform, folder, path)")
        .distinct()
        .collect()
    )


def _fingerprint_schemas_per_file(files: DataFrame) -> Iterable[tuple[str, str]]:
    """Read each footer in its own small Spark job, as a fallback for storage PyArrow cannot access."""
    spark = files.sparkSession
    paths = [row.path for row in files.collect()]
    return zip(
        map_concurrently(
            spark,
            lambda path: spark.read.parquet(path).schema.json(),
            escape_glob_paths(paths),
        ),
        paths,
    )
