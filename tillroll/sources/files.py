"""File system utilities that the DataFrame API lacks, for any Hadoop-compatible path."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _hadoop_class(spark: SparkSession, name: str):
    return _jvm_class(spark, f"org.apache.hadoop.{name}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def get_input_bytes(df: DataFrame, most_files: int) -> int | None:
    """Return the total size of a DataFrame's input files, or None if it has none or more than ``most_files``."""
    uris = df._jdf.inputFiles()
    if not 0 < len(uris) <= most_files:
        return None
    resolved_paths = (_get_fs_and_path(df.sparkSession, unquote(uri)) for uri in uris)
    return sum(
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding those Spark treats as hidden, or [] if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Recursively list the data files at ``path``, which may be a folder or a single file."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return sorted(map(unquote, files_df.inputFiles()))


def data_files_by_relative_path(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the files from :func:`list_data_files`, keyed by their path relative to ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    prefix = fs.makeQualified(hadoop_path).toUri().getPath().rstrip("/") + "/"
    return {path.partition(prefix)[2]: path for path in list_data_files(spark, folder)}


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line of an optionally compressed UTF-8 file, or None if the file is empty."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    codec = _hadoop_class(spark, "io.compress.CompressionCodecFactory")(
        fs.getConf()
    ).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    decoder = _jvm_class(spark, "java.io.InputStreamReader")(
        codec.createInputStream(stream) if codec else stream, "UTF-8"
    )
    with closing(_jvm_class(spark, "java.io.BufferedReader")(decoder)) as reader:
        return reader.readLine()


def atomic_move(
    spark: SparkSession, source: str, target: str, replace: bool = False
) -> None:
    """Move a file atomically. Fails if the target exists, unless ``replace`` is set."""
    fs, source_path = _get_fs_and_path(spark, source)
    rename_enum = _hadoop_class(spark, "fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
    file_context = _hadoop_class(spark, "fs.FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    file_context.rename(source_path, _get_fs_and_path(spark, target)[1], options)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file, replacing the target atomically so that readers never see a partial copy."""
    with temporary_folder(spark, target.rpartition("/")[0]) as folder:
        temp_path = f"{folder}/draft"
        conf = spark._jsc.hadoopConfiguration()
        _hadoop_class(spark, "fs.FileUtil").copy(
            *_get_fs_and_path(spark, source),
            *_get_fs_and_path(spark, temp_path),
            False,
            conf,
        )
        atomic_move(spark, temp_path, target, replace=True)


def atomic_create(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Create a small file atomically. Fails if it already exists."""
    temp_path = make_unique_path(path.rpartition("/")[0], "_draft")
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(
            bytearray(content.encode() if isinstance(content, str) else content)
        )
    atomic_move(spark, temp_path, path)


def make_unique_path(parent: str, purpose: str) -> str:
    """Return a unique path under ``parent``, using ``purpose`` as the name prefix."""
    return f"{parent.rstrip('/')}/{purpose}-{uuid4().hex}"


def create_session_folder(spark: SparkSession, parent: str) -> str:
    """Create a folder under ``parent`` that is deleted when the Spark application exits."""
    folder = make_unique_path(parent, "interim")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def folder_kept_on_success(
    spark: SparkSession, parent: str, purpose: str
) -> Iterator[str]:
    """Yield a unique folder path under ``parent``, and delete the folder if the ``with`` block raises."""
    folder = make_unique_path(parent, purpose)
    try:
        yield folder
    except (Exception, KeyboardInterrupt):
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)
        raise


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a folder under ``parent`` that is deleted when the ``with`` block exits."""
    folder = make_unique_path(parent, "_temporary")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)
