"""Distributed listing, reading and writing of whole text files with exact file names.

Spark's built-in file sources cannot do this: they generate output file names, skip empty and hidden files,
and take input paths as a driver-side list. Here, file names are DataFrame rows. Python only handles
byte I/O; all parsing stays in the JVM.
"""

import posixpath
import sys
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    timestamp_micros,
    try_validate_utf8,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from placetally.session import get_parallelism
from placetally.sources.storage import make_folder, qualify_path, require_path_exists

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Deep enough to reach the date folders (one per collector per day).
_PARALLEL_LISTING_DEPTH = 3
_BATCH_ROWS = 10_000
_BATCH_BYTES = 32 * 1024 * 1024


def list_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """List ``file_name`` and ``landed_at`` for every file under ``root`` whose name starts with ``prefix``.

    Names are relative to the root. The listing reruns whenever the result is evaluated. Subfolders are
    repartitioned across tasks at each of the top levels, and each task lists one folder at a time.
    """
    require_path_exists(spark, root)
    expand = partial(_expand_folders, qualify_path(spark, root), prefix)
    entries = _create_root_entry(spark)
    for _ in range(_PARALLEL_LISTING_DEPTH):
        entries = _repartition_files(
            entries.mapInArrow(partial(expand, False), entries.schema)
        )
    files = entries.mapInArrow(partial(expand, True), entries.schema)
    return files.select("file_name", timestamp_micros("micros").alias("landed_at"))


def list_in_subfolders(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Return the ``file_name`` of every ``<subfolder>/<name>`` file in ``root``, listing only the root itself."""
    require_path_exists(spark, root)
    root_path = qualify_path(spark, root)
    root_df = _create_root_entry(spark)
    subfolders = root_df.mapInArrow(
        partial(_expand_folders, root_path, "", False), root_df.schema
    ).filter("is_folder")
    candidates = subfolders.select(
        concat("file_name", lit(f"/{name}")).alias("file_name")
    )
    return _repartition_files(candidates).mapInArrow(
        partial(_filter_existing_files, root_path), candidates.schema
    )


def read_files(files: DataFrame, root: str) -> DataFrame:
    """Add a ``body`` column with each file's text, or null if the file is missing or not valid UTF-8."""
    spark = files.sparkSession
    schema = StructType([*files.schema.fields, StructField("body", BinaryType())])
    return (
        _repartition_files(files)
        .mapInArrow(partial(_read_bodies, qualify_path(spark, root)), schema)
        .withColumn("body", try_validate_utf8(col("body").cast("string")))
    )


def write_files(
    chunks: DataFrame,
    root: str,
    order_by: Sequence[str] = (),
    frame: tuple[str, str, str] = ("", "", ""),
) -> None:
    """Write one file per ``file_name`` from its non-null ``text`` chunks, overwriting any existing file.

    ``frame`` is a (header, separator, footer) tuple. Chunks are streamed, so the whole file is never held
    in memory. It appears under its final name only when complete, so tasks can safely be retried.
    """
    spark = chunks.sparkSession
    make_folder(spark, root)
    (
        _repartition_files(chunks)
        .sortWithinPartitions("file_name", *order_by)
        .select("file_name", "text")
        .mapInArrow(
            partial(_write_partition, qualify_path(spark, root), frame), "files long"
        )
        .write.format("noop")
        .mode("append")
        .save()
    )


def write_json_objects(members: DataFrame, root: str) -> None:
    """Write one multi-line JSON object per ``file_name`` from its ``member`` strings, skipping nulls."""
    write_files(
        members.select("file_name", col("member").alias("text")),
        root,
        ["text"],
        ("{\n", ",\n", "\n}\n"),
    )


def resolve_arrow_path(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified folder to an Arrow file system and a path within it, for use inside a task."""
    scheme, _, location = root.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location.rstrip("/")
    authority, _, folder = location.removeprefix("//").partition("/")
    file_system, base = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return file_system, posixpath.join(base, folder).rstrip("/")


def _create_root_entry(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1).selectExpr(
        "'' AS file_name", "0L AS micros", "true AS is_folder"
    )


def _repartition_files(df: DataFrame) -> DataFrame:
    """Repartition by file name to spread files across all tasks, regardless of row size.

    Hashing the name prevents Spark from reusing an earlier shuffle on ``file_name``, which it may have coalesced.
    """
    return df.repartition(get_parallelism(df.sparkSession), xxhash64("file_name"))


def _join_path(folder: str, name: str) -> str:
    if {"", ".", ".."} & set(name.split("/")):
        raise ValueError(f"not a plain relative file name: {name!r}")
    return f"{folder}/{name}"


def _expand_folders(
    root: str, prefix: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base = resolve_arrow_path(root)

    def list_entries(folder: str) -> Iterator[dict]:
        for info in file_system.get_file_info(
            fs.FileSelector(f"{base}/{folder}".rstrip("/"), allow_not_found=True)
        ):
            name = info.path[len(base) + 1 :]
            if info.is_file and name.startswith(prefix):
                yield {
                    "file_name": name,
                    "micros": info.mtime_ns // 1000,
                    "is_folder": False,
                }
            elif info.type == fs.FileType.Directory and f"{name}/".startswith(
                prefix[: len(name) + 1]
            ):
                yield from (
                    list_entries(name)
                    if recursive
                    else [{"file_name": name, "micros": 0, "is_folder": True}]
                )

    for batch in batches:
        yield batch.filter(
            [not is_folder for is_folder in batch["is_folder"].to_pylist()]
        )
        entries = chain.from_iterable(
            map(list_entries, batch.filter(batch["is_folder"])["file_name"].to_pylist())
        )
        while rows := list(islice(entries, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(rows, batch.schema)


def _filter_existing_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base = resolve_arrow_path(root)
    for batch in batches:
        file_infos = file_system.get_file_info(
            [_join_path(base, name) for name in batch["file_name"].to_pylist()]
        )
        yield batch.filter(pa.array([info.is_file for info in file_infos], pa.bool_()))


def _read_bodies(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base = resolve_arrow_path(root)
    for batch in batches:
        bodies, buffered_bytes = [], 0
        for num_processed, name in enumerate(batch["file_name"].to_pylist(), start=1):
            try:
                with file_system.open_input_stream(
                    _join_path(base, name), compression=None
                ) as stream:
                    bodies.append(stream.read())
                buffered_bytes += len(bodies[-1])
            except FileNotFoundError:
                bodies.append(None)
            if buffered_bytes >= _BATCH_BYTES or num_processed == batch.num_rows:
                files = batch.slice(num_processed - len(bodies), len(bodies))
                yield files.append_column("body", pa.array(bodies, pa.binary()))
                bodies, buffered_bytes = [], 0


def _write_partition(
    root: str, frame: tuple[str, str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base = resolve_arrow_path(root)
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    num_written = 0
    for name, file_rows in groupby(rows, itemgetter(0)):
        _write_file(
            file_system,
            _join_path(base, name),
            (text for _, text in file_rows if text is not None),
            frame,
        )
        num_written += 1
    yield pa.RecordBatch.from_pydict({"files": [num_written]})


def _write_file(
    file_system: fs.FileSystem,
    path: str,
    chunks: Iterator[str],
    frame: tuple[str, str, str],
) -> None:
    header, separator, footer = frame
    folder = posixpath.dirname(path)
    file_system.create_dir(folder)
    first_chunks = list(islice(chunks, 2))
    if len(first_chunks) < 2 and not any((header, *first_chunks, footer)):
        # An empty file cannot be partially written, so no temp file is needed.
        file_system.open_output_stream(path, compression=None).close()
        return
    temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as stream:
        stream.write(header.encode())
        for index, text in enumerate(chain(first_chunks, chunks)):
            stream.write((separator + text if index else text).encode())
        stream.write(footer.encode())
    file_system.move(temp_path, path)
