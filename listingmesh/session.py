"""Session helpers: a tuned local session for development, and the shared work folder.

On a cluster the session comes from the platform; the library only reads two settings from it:

* ``spark.checkpoint.dir`` (or the SparkContext checkpoint dir): a shared folder used to cut
  lineage in iterative jobs and as the default root for written tables.
* ``spark.listingmesh.outputDir`` (optional): where jobs that write tables put them. When unset,
  ``<checkpoint dir>/listingmesh`` is used.

Only a local session (``local[...]`` master) may fall back to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.listingmesh.outputDir"


def local_session(app_name: str = "listingmesh", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are designed for (AQE on, UI off, UTC)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one gets a fresh temp folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder the executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="listingmesh-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by the jobs (see module docstring)."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/listingmesh"


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the output root, for one run of one job."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Cuts the lineage of iterative and reused results with a copy that every executor can reach,
    so a lost executor costs only its own running tasks.
    """
    spark = df.sparkSession
    path = fresh_output_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_path(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system so it works on any storage."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the files and folders that match a path pattern."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath)
    return [status.getPath().getName() for status in found or []]


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Publish a new small text file in one step: write it under another name, then rename it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(target) or not fs.rename(tmp, target):
        raise OSError(f"could not publish {path}")


def read_text_file(spark: SparkSession, path: str) -> str | None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
