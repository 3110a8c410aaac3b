"""Atomically create a small file so that exactly one of several concurrent writers succeeds.

The commit protocol depends on which atomic operation the storage system provides:

- ``link``: on a mounted filesystem, creating a hard link fails if the target already exists.
- ``rename``: a hierarchical filesystem such as HDFS renames folders atomically and never overwrites
  a non-empty one. The committed "file" is then a folder containing the text.
- ``conditional``: an object store atomically creates an object only if its key does not exist.

Stores that support none of these are rejected unless ``PROTOCOL_SETTING`` is ``single-writer``.
That setting can also force one of the three, such as ``rename`` for a mount without hard links.
"""

import os

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from loadbay.storage import Location, WorkFolders

PROTOCOL_SETTING = "spark.loadbay.commit.protocol"

_CONTENT = "content"
_HDFS_SCHEMES = ("hdfs", "webhdfs", "swebhdfs")
_ATOMIC_RENAME_SCHEMES = ("file", *_HDFS_SCHEMES)
_CONDITIONAL_SCHEMES = ("gs",)
# Both the Hadoop path capability for conditional create and the writer option that requires it.
_CONDITIONAL_CREATE_OPTION = "fs.option.create.conditional.overwrite"


class UnsafeStoreError(RuntimeError):
    """Raised when a store cannot guarantee that only one of two concurrent commits succeeds."""


def get_commit_protocol(spark: SparkSession, location: Location) -> str:
    """Return the name of the commit protocol to use for ``location``."""
    if configured_protocol := spark.conf.get(PROTOCOL_SETTING, None):
        if configured_protocol not in _PROTOCOLS:
            raise ValueError(
                f"{PROTOCOL_SETTING} must be one of {', '.join(_PROTOCOLS)}"
            )
        return configured_protocol
    scheme = location.uri.partition(":")[0]
    if location.is_mounted:
        return "link"
    if scheme in _ATOMIC_RENAME_SCHEMES:
        return "rename"
    if scheme in _CONDITIONAL_SCHEMES or _supports_conditional_create(spark, location):
        return "conditional"
    raise UnsafeStoreError(
        f"the {scheme} store at {location.uri} cannot refuse the second of two simultaneous "
        f"commits; if only one job writes at a time, set {PROTOCOL_SETTING} to single-writer"
    )


def create_exclusively(spark: SparkSession, file: Location, text: str) -> None:
    """Atomically create ``file`` containing ``text``. Raise ``FileExistsError`` if it exists."""
    _PROTOCOLS[get_commit_protocol(spark, file)](spark, file, text)


def read_committed_text(file: Location) -> str:
    """Read the text written by ``create_exclusively``, regardless of the commit protocol."""
    return (file if file.info().is_file else file / _CONTENT).read_text()


def replace_atomically(spark: SparkSession, file: Location, text: str) -> None:
    """Overwrite ``file`` so that readers see the old or the new text, never a missing file."""
    if file.uri.partition(":")[0] not in _HDFS_SCHEMES:
        file.write_text(text)
        return
    # On HDFS, Arrow deletes the old file first. Only Hadoop's FileContext can rename over it.
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    target_path = _to_hadoop_path(spark, file)
    rename_options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
    rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
    file_context = hadoop_fs.FileContext.getFileContext(
        target_path.toUri(), spark._jsc.hadoopConfiguration()
    )
    with WorkFolders() as work_folders:
        staging_file = work_folders.new(file.parent, "draft-") / _CONTENT
        staging_file.write_text(text)
        file_context.rename(
            _to_hadoop_path(spark, staging_file), target_path, rename_options
        )


def _commit_by_link(spark: SparkSession, file: Location, text: str) -> None:
    with WorkFolders() as work_folders:
        staging_file = work_folders.new(file.parent, "draft-") / _CONTENT
        staging_file.write_text(text)
        os.link(staging_file.path, file.path)


def _commit_by_rename(spark: SparkSession, file: Location, text: str) -> None:
    with WorkFolders() as work_folders:
        staging_folder = work_folders.new(file.parent, "draft-")
        (staging_folder / _CONTENT).write_text(text)
        is_renamed = _get_hadoop_filesystem(spark, file).rename(
            _to_hadoop_path(spark, staging_folder), _to_hadoop_path(spark, file)
        )
    # If the target exists, Hadoop either fails the rename or moves the staging folder inside it.
    if (nested_folder := file / staging_folder.name).exists():
        nested_folder.filesystem.delete_dir(nested_folder.path)
        raise FileExistsError(file.uri)
    if not is_renamed:
        raise (
            FileExistsError(file.uri)
            if file.exists()
            else OSError(f"cannot create {file.uri}")
        )


def _commit_by_conditional_create(
    spark: SparkSession, file: Location, text: str
) -> None:
    builder = (
        _get_hadoop_filesystem(spark, file)
        .createFile(_to_hadoop_path(spark, file))
        .recursive()
        .overwrite(False)
    )
    if _supports_conditional_create(spark, file):
        builder.must(_CONDITIONAL_CREATE_OPTION, "true")
    try:
        stream = builder.build()
        stream.write(text.encode())
        stream.close()
    except Py4JJavaError as error:
        # Connectors report conflicts differently, and a lost response may hide a successful write.
        if not file.exists():
            raise
        if read_committed_text(file) != text:
            raise FileExistsError(file.uri) from error


def _commit_as_single_writer(spark: SparkSession, file: Location, text: str) -> None:
    if file.exists():
        raise FileExistsError(file.uri)
    file.write_text(text)


_PROTOCOLS = {
    "link": _commit_by_link,
    "rename": _commit_by_rename,
    "conditional": _commit_by_conditional_create,
    "single-writer": _commit_as_single_writer,
}


def _supports_conditional_create(spark: SparkSession, location: Location) -> bool:
    filesystem = _get_hadoop_filesystem(spark, location)
    return filesystem.hasPathCapability(
        _to_hadoop_path(spark, location), _CONDITIONAL_CREATE_OPTION
    )


def _to_hadoop_path(spark: SparkSession, location: Location) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location.uri)


def _get_hadoop_filesystem(spark: SparkSession, location: Location) -> JavaObject:
    """Get the Hadoop FileSystem via Py4J; PySpark has no public API for it or its configuration."""
    return _to_hadoop_path(spark, location).getFileSystem(
        spark._jsc.hadoopConfiguration()
    )
