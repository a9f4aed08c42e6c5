"""Parquet I/O and scratch storage on any Hadoop-compatible file system configured for Spark."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from placetally.schemas import DATA_FILES


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path``. PySpark has no other way to use the cluster's credentials."""
    # Look up the fully qualified class name at once; chained attribute access searches the classpath at every step.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, unescaped path, including its file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob. They are listed on the driver, so the pattern should match only a few."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents unless they exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


def get_or_create_layout_setting(
    spark: SparkSession, folder: str, name: str, default: int
) -> int:
    """Read an integer layout setting from its marker file, creating the marker with ``default`` if it is missing."""
    markers = glob(spark, f"{folder}/_{name}_*")
    if not markers:
        touch(spark, f"{folder}/_{name}_{default}")
    return int(markers[0].rpartition("_")[2]) if markers else default


def require_path_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if the path is missing. Use where treating it as empty would be unsafe."""
    if not exists(spark, path):
        raise FileNotFoundError(f"no such file or folder: {path}")


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise ``ValueError`` if the paths overlap, since overwriting ``target`` would modify ``source``."""
    source_prefix, target_prefix = (
        qualify_path(spark, path).rstrip("/") + "/" for path in (source, target)
    )
    if source_prefix.startswith(target_prefix) or target_prefix.startswith(
        source_prefix
    ):
        raise ValueError(f"the output {target} overlaps {source}")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read Parquet files recursively, matching columns by name. Missing paths are treated as empty."""
    existing = [path for path in paths if exists(spark, path)]
    if not existing:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*existing)
    )


def list_data_files(spark: SparkSession, *paths: str) -> DataFrame:
    """List ``path``, ``length`` and ``modificationTime`` of the ``read_parquet`` input files without opening them."""
    existing = [path for path in paths if exists(spark, path)]
    if not existing:
        return create_empty_df(spark, DATA_FILES)
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(existing)
        .select(*DATA_FILES.names)
    )


def replace_parquet(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite an entire Parquet folder with ``df`` and return a DataFrame that reads it back."""
    # Pass the mode in uppercase: Spark uppercases it with the default locale, which fails in Turkish.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "STATIC")
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_shared_temp_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


class Scratch:
    """A temporary folder under the checkpoint directory for results that must survive executor loss.

    The folder is deleted at the end of a ``with`` block, or otherwise when the application exits. The checkpoint
    directory is optional only in local mode, which falls back to the system temp directory.
    """

    def __init__(self, spark: SparkSession):
        self.folder = f"{_get_shared_temp_folder(spark).rstrip('/')}/placetally-{uuid.uuid4().hex}"
        self._file_system, self._path = _resolve_hadoop_path(spark, self.folder)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the folder immediately. DataFrames materialized in it can no longer be read."""
        self._file_system.cancelDeleteOnExit(self._path)
        self._file_system.delete(self._path, True)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back, truncating its lineage."""
        return replace_parquet(df, f"{self.folder}/{uuid.uuid4().hex}")
