"""Write rows of text into exactly named files, one task per group of files.

Spark's file sinks name files ``part-*`` and skip empty groups. Exports need
exact names (``ExportData_<end>.csv``, ``dataset_00000042.csv``), files for
empty windows, a code page other than UTF-8, and line order inside each file.

The lines are hash-partitioned by file name and sorted within partitions, so
every file is produced by one task that streams its lines in order; an
Arrow-batched ``mapInArrow`` function writes them, as the bytes that Arrow holds, through
``pyarrow.fs`` (local, HDFS or object stores). Each file is written under a
temporary name and moved into place, so a retried or speculative task
replaces rather than corrupts it. Memory per task is one Arrow batch, however
large a single file grows. The result is a manifest (file name, lines,
bytes), checkpointed so the writes happen once and the manifest stays
distributed.
"""

from __future__ import annotations

import re

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagseries.session import ensure_checkpoint_dir, ship_package

MANIFEST_SCHEMA = "file_name string, line_count long, byte_count long"


def open_filesystem(folder: str):
    """(filesystem, path) for a folder given as a local path or a URI, in any form Spark takes."""
    import pyarrow.fs as pafs

    if folder.startswith("file:"):  # Spark also writes file:/path
        return pafs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    if folder.startswith(("s3a://", "s3n://")):
        folder = "s3" + folder[3:]
    if "://" in folder:
        return pafs.FileSystem.from_uri(folder)
    return pafs.LocalFileSystem(), folder


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` as a URI in the file system that Spark takes it for, so that writers outside Spark mean the same place."""
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", path):
        return path
    try:
        context = spark.sparkContext
    except PySparkNotImplementedError:  # a remote session doesn't tell its default file system
        return path
    plain = context._jvm.org.apache.hadoop.fs.Path(path)
    return plain.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(plain).toString()


def path_exists(path: str) -> bool:
    """True when a file or folder exists at ``path`` (local path or URI)."""
    import pyarrow.fs as pafs

    fs, p = open_filesystem(path)
    return fs.get_file_info(p).type != pafs.FileType.NotFound


def file_names(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name) of the files directly in ``folder``, from its listing. Spark's own readers skip empty files."""
    import pyarrow.fs as pafs

    fs, base = open_filesystem(full_path(spark, folder))
    listed = fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))
    return spark.createDataFrame([(info.base_name,) for info in listed if info.is_file], "file_name string")


def _text_bytes(part) -> memoryview:
    """The UTF-8 text of all of ``part``, an Arrow text array, which lies there in one piece."""
    import pyarrow as pa

    _, offsets, data = part.buffers()
    if not len(part) or data is None:
        return memoryview(b"")
    wide = pa.types.is_large_string(part.type)
    places = memoryview(offsets).cast("B").cast("q" if wide else "i")
    return memoryview(data).cast("B")[places[part.offset]:places[part.offset + len(part)]]


def _file_writer(folder: str, encoding: str):
    def write(batches):
        import uuid

        import pyarrow as pa
        import pyarrow.compute as pc

        fs, base = open_filesystem(folder)
        fs.create_dir(base, recursive=True)
        done: list[tuple[str, int, int]] = []
        state = {"name": None, "stream": None, "tmp": None, "lines": 0, "bytes": 0}

        def close():
            if state["name"] is None:
                return
            state["stream"].close()
            fs.move(state["tmp"], f"{base}/{state['name']}")
            done.append((state["name"], state["lines"], state["bytes"]))
            state["name"] = None

        def open_(name):
            tmp = f"{base}/.{name}.{uuid.uuid4().hex}.tmp"
            state.update(name=name, stream=fs.open_output_stream(tmp), tmp=tmp, lines=0, bytes=0)

        try:
            for batch in batches:
                names, text, at = pc.run_end_encode(batch.column("file_name")), batch.column("text"), 0
                for name, end in zip(names.values.to_pylist(), names.run_ends.to_pylist()):
                    if name != state["name"]:
                        close()
                        open_(name)
                    part, at = text.slice(at, end - at), end
                    data = _text_bytes(part)
                    if encoding.lower() not in ("utf-8", "utf8"):
                        data = str(data, "utf-8").encode(encoding, errors="replace")
                    state["stream"].write(data)
                    state["lines"] += len(part) - part.null_count
                    state["bytes"] += len(data)
            close()
        except BaseException:
            if state["stream"] is not None and state["name"] is not None:
                state["stream"].close()
                fs.delete_file(state["tmp"])
            raise
        columns = zip(*done) if done else ([], [], [])
        types = (("file_name", pa.string()), ("line_count", pa.int64()), ("byte_count", pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, (_, t) in zip(columns, types)], [n for n, _ in types])

    return write


def write_named_files(lines: DataFrame, folder: str, order_by: list[Column] | None = None,
                      files: DataFrame | None = None, encoding: str = "utf-8", newline: str = "\r\n",
                      num_partitions: int | None = None, prepartitioned: bool = False) -> DataFrame:
    """Write ``lines`` (``file_name``, ``line`` and any sort columns) into ``folder/<file_name>``.

    ``order_by`` orders lines inside each file. ``files`` (a ``file_name``
    column) lists files to create even when they get no line; those are
    written by a second, metadata-sized pass. ``prepartitioned`` tells the
    writer that ``lines`` is already hash-partitioned by ``file_name`` (for
    example because an upstream window function needed it), which saves a
    shuffle. Returns the manifest ``file_name, line_count, byte_count``; a
    rerun with the same input rewrites the same files.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    folder = full_path(spark, folder)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    placed = lines if prepartitioned else lines.repartition(n, "file_name")
    # names of one folder begin alike, so they are told apart by their hash first
    by_file = [F.xxhash64("file_name"), F.col("file_name")]
    ordered = placed.sortWithinPartitions(*by_file, *(order_by or []))
    manifest = ordered.select("file_name", F.concat("line", F.lit(newline)).alias("text")).mapInArrow(
        _file_writer(folder, encoding), MANIFEST_SCHEMA).checkpoint(eager=True)
    if files is None:
        return manifest
    missing = files.select("file_name").distinct().join(manifest, "file_name", "left_anti")
    empty = missing.select("file_name", F.lit(None).cast("string").alias("text")).repartition(n, "file_name")
    written = empty.sortWithinPartitions("file_name").mapInArrow(
        _file_writer(folder, encoding), MANIFEST_SCHEMA).checkpoint(eager=True)
    return manifest.unionByName(written)
