"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.isFile(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and directories matching a glob pattern. Raise ``FileNotFoundError`` if there are none."""
    filesystem, hadoop_path = _resolve(spark, pattern)
    paths = [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    ]
    if not paths:
        raise FileNotFoundError(pattern)
    return paths


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    filesystem, destination = _resolve(spark, target)
    if filesystem.exists(destination):
        raise FileExistsError(target)
    filesystem.mkdirs(destination.getParent())
    if not filesystem.rename(_resolve(spark, source)[1], destination):
        raise OSError(f"could not rename {source} to {target}")


def delete_directory(spark: SparkSession, path: str) -> None:
    """Delete a directory recursively. Use only on uniquely named directories created by this run."""
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, failing if it already exists."""
    filesystem, hadoop_path = _resolve(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    filesystem, hadoop_path = _resolve(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def ensure_temp_directory(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted when the application exits. Do nothing if it already exists."""
    filesystem, hadoop_path = _resolve(spark, path)
    if not filesystem.exists(hadoop_path):
        filesystem.mkdirs(hadoop_path)
        filesystem.deleteOnExit(hadoop_path)
