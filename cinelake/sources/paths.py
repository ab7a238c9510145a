"""Path checks through Hadoop's FileSystem, so they work on any shared store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def make_dir(spark: SparkSession, path: str) -> None:
    """Make a folder and those above it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def complete_dirs(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Child folders named ``prefix...`` whose Spark write was finished."""
    return [d for d in child_dirs(spark, path)
            if d.startswith(prefix) and path_exists(spark, f"{path}/{d}/_SUCCESS")]


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def move_file(spark: SparkSession, folder: str, suffix: str, target: str) -> None:
    """Move the one file in ``folder`` that ends in ``suffix`` to ``target``, replacing what is there."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    source, place = hadoop.Path(folder), hadoop.Path(target)
    fs = source.getFileSystem(conf)
    fs.mkdirs(place.getParent())
    file = next(s.getPath() for s in fs.listStatus(source) if s.getPath().getName().endswith(suffix))
    if not fs.exists(place) and fs.rename(file, place):
        return
    replace = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    replace[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), conf).rename(file, fs.makeQualified(place), replace)


def remove_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself has made."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
