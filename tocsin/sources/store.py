"""Storage utilities: the cluster's shared checkpoint directory and versioned tables with atomic commits.

Overwriting a partition in place deletes the old files before the new ones are moved in, so a failure in between
loses data. Instead, a job writes its rows to a new directory and commits a small manifest that publishes them
atomically with the job's metadata (``notes``), such as its source offset::

    alarms/version=00000002-9f0c/period=2025-03-24/part-0.parquet
    alarms/manifests/00000002.json

Superseded files are not deleted. Concurrent writes to a table are not supported.
"""

import json
import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager
from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType, TimestampType

# An active partition is compacted into a single directory after this many appends.
MAX_APPENDS = 200

# Merges duplicate or superseded rows, preserving the input columns.
MergeFn = Callable[[DataFrame], DataFrame]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``checkpoint()`` at the folder named by ``spark.checkpoint.dir``, and return that folder.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tocsin-")
    if checkpoint_dir not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory under the checkpoint directory. It survives executor loss and is deleted on exit."""
    scratch_dir = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tocsin-{uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Like ``checkpoint()``, but use Parquet, which stores wide rows far more compactly and supports pruning."""
    path = f"{create_scratch_dir(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_manifest(spark: SparkSession, table: str) -> dict:
    """Return the latest manifest: ``version`` (0 before any commit), directories of ``partitions``, and ``notes``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    file_system = hadoop_path(table).getFileSystem(spark._jsc.hadoopConfiguration())

    # Version numbers are contiguous, so an exponential search finds the latest without listing the directory.
    version, step = 0, 1
    while step:
        if file_system.exists(
            hadoop_path(f"{table}/manifests/{version + step:08d}.json")
        ):
            version, step = version + step, 2 * step
        else:
            step //= 2
    if not version:
        return {"version": 0, "partitions": {}, "notes": {}}
    with closing(
        file_system.open(hadoop_path(f"{table}/manifests/{version:08d}.json"))
    ) as stream:
        return json.loads(bytes(stream.readAllBytes()))


@contextmanager
def new_version(
    spark: SparkSession, table: str, replaces: Iterable = (), notes: dict | None = None
) -> Iterator[str]:
    """Yield the directory for a new table version, and commit it if the block succeeds.

    Partitions written there are added to the table, and existing partitions listed in ``replaces`` are removed.
    Use ``get_current_folder`` to locate unpartitioned output, such as a model.
    """
    manifest = read_manifest(spark, table)
    version = manifest["version"] + 1
    version_dir = f"version={version:08d}-{uuid4().hex}"
    yield f"{table}/{version_dir}"

    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    file_system = hadoop_path(table).getFileSystem(spark._jsc.hadoopConfiguration())
    replaced_partitions = {str(value) for value in replaces}
    partitions = {
        value: dirs
        for value, dirs in manifest["partitions"].items()
        if value not in replaced_partitions
    }
    for file_status in file_system.globStatus(
        hadoop_path(f"{table}/{version_dir}/*=*")
    ):
        partition_dir = file_status.getPath().getName()
        partitions.setdefault(partition_dir.partition("=")[2], []).append(
            f"{version_dir}/{partition_dir}"
        )
    manifest.update(
        version=version,
        folder=version_dir,
        partitions=partitions,
        notes=manifest["notes"] | (notes or {}),
    )

    # Write to a temporary file and rename it so that readers never see a partial manifest.
    temp = hadoop_path(f"{table}/{version_dir}/_manifest")
    target = hadoop_path(f"{table}/manifests/{version:08d}.json")
    with closing(file_system.create(temp, False)) as stream:
        stream.write(json.dumps(manifest).encode())
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(temp, target):
        raise FileExistsError(f"Another job has changed {table}; run this one again.")


def get_current_folder(spark: SparkSession, table: str) -> str:
    """Return the latest version directory of a model, or of a table that is always written in full."""
    manifest = read_manifest(spark, table)
    if not manifest["version"]:
        raise FileNotFoundError(f"Nothing has been saved at {table} yet.")
    return f"{table}/{manifest['folder']}"


def read_current(
    spark: SparkSession,
    table: str,
    schema: str,
    partitions: Iterable | None = None,
    file_format: str = "parquet",
    merge: MergeFn | None = None,
) -> DataFrame:
    """Read the given partitions (all by default) from the current snapshot. A missing table reads as empty.

    ``merge`` is applied only to partitions with multiple appends; the rest are scanned directly.
    """
    partition_dirs = read_manifest(spark, table)["partitions"]
    selected = [
        p
        for p in (partition_dirs if partitions is None else map(str, partitions))
        if p in partition_dirs
    ]
    if merge and (fragmented := [p for p in selected if len(partition_dirs[p]) > 1]):
        compacted_df = read_current(
            spark, table, schema, sorted(set(selected) - set(fragmented)), file_format
        )
        return compacted_df.unionByName(
            merge(read_current(spark, table, schema, fragmented, file_format))
        )

    paths = [
        f"{table}/{partition_dir}"
        for p in selected
        for partition_dir in partition_dirs[p]
    ]
    if not paths:
        # limit(0) lets the optimizer treat this as an empty relation.
        return spark.createDataFrame([], schema).limit(0)
    return (
        spark.read.format(file_format)
        .schema(schema)
        .option("basePath", table)
        .load(paths)
        .drop("version")
    )


def append(
    df: DataFrame,
    table: str,
    schema: str,
    notes: dict | None = None,
    merge: MergeFn | None = None,
    **options,
) -> None:
    """Append a batch to a table partitioned by ``period``, keeping write volume proportional to the batch size.

    If new rows can supersede existing ones, the writer and readers must use the same ``merge``. A period is closed
    once a batch writes only to later periods, and the next commit compacts it into a single directory that needs no
    merge on read. A period is also compacted after MAX_APPENDS appends. ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    partition_dirs = read_manifest(spark, table)["partitions"]
    latest_versions = {
        period: dirs[-1].partition("/")[0] for period, dirs in partition_dirs.items()
    }
    first_active = max(sorted(latest_versions), key=latest_versions.get, default="")
    periods_to_compact = [
        period
        for period, dirs in partition_dirs.items()
        if len(dirs) >= (2 if period < first_active else MAX_APPENDS)
    ]
    df = read_current(spark, table, schema, periods_to_compact).unionByName(df)
    with new_version(
        spark, table, replaces=periods_to_compact, notes=notes
    ) as version_dir:
        output_df = (merge(df) if merge else df).hint("rebalance", "period")
        output_df.write.options(**options).partitionBy("period").parquet(version_dir)


def read_range(
    spark: SparkSession,
    table: str,
    schema: str,
    time_column: str,
    start: datetime | date | None = None,
    end: datetime | date | None = None,
    merge: MergeFn | None = None,
) -> DataFrame:
    """Read rows between the optional, inclusive bounds ``start`` and ``end``, with partition pruning.

    The table must be partitioned by the first day of the period containing ``time_column``. Timezone-aware
    timestamps are partitioned by their UTC date.
    """
    time_type = StructType.fromDDL(schema)[time_column].dataType
    if time_type == TimestampType():
        start, end = start and start.astimezone(UTC), end and end.astimezone(UTC)

    periods = sorted(read_manifest(spark, table)["partitions"])
    in_range = lit(True)
    if start is not None:
        first_period = max(
            (period for period in periods if period <= start.isoformat()), default=""
        )
        periods = [period for period in periods if period >= first_period]
        in_range &= col(time_column) >= lit(start.isoformat()).cast(time_type)
    if end is not None:
        periods = [period for period in periods if period <= end.isoformat()]
        in_range &= col(time_column) <= lit(end.isoformat()).cast(time_type)
    return read_current(spark, table, schema, periods, merge=merge).filter(in_range)
