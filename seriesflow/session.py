"""Session-level helpers: where jobs keep checkpoints and written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "seriesflow.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the SparkContext setting).  Only a
    local-mode session without one gets a fresh folder of its own, because
    there the local disk is the shared disk; on a cluster a missing setting is
    an error rather than a silent machine-local path.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder before running seriesflow jobs"
        )
    path = tempfile.mkdtemp(prefix="seriesflow-ckpt-")
    sc.setCheckpointDir(path)
    spark.conf.set(CHECKPOINT_CONF, path)
    return path


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``seriesflow.output.dir`` when set, else a ``seriesflow`` folder inside the
    shared checkpoint folder.
    """
    path = spark.conf.get(OUTPUT_CONF, None)
    if path:
        return path.rstrip("/")
    return checkpoint_dir(spark) + "/seriesflow"


def run_folder(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """A new folder for one run of a job; runs never share or overwrite folders."""
    base = (output_dir or output_root(spark)).rstrip("/")
    return f"{base}/{job}/run-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make ``seriesflow`` importable in Python workers (once per SparkContext).

    Grouped-map steps (forecast fits, boosted trees) run library functions in
    Python workers.  A zip of the package is built once on the driver and
    added with ``addPyFile``; Spark then distributes it with the tasks.  On a
    cluster where the package is installed on every executor (or passed with
    ``--py-files``), set ``seriesflow.ship_package`` to ``false`` to skip this.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if spark.conf.get("seriesflow.ship_package", "true").lower() == "false":
        return
    if getattr(sc, "_seriesflow_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="seriesflow-pkg-")
    archive = os.path.join(folder, "seriesflow.zip")
    root = os.path.dirname(package_dir)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    sc._seriesflow_shipped = True


def spread_groups(df, keys):
    """Hash-partition rows by the group keys into four partitions per core slot.

    Grouped-map steps are compute-heavy per group but move little data, so
    adaptive execution would coalesce their shuffle into a few partitions and
    run the groups one after another.  An explicit partition count keeps them
    spread over all executors, and the grouped map reuses this partitioning
    without another exchange.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(4 * slots, 1), *keys)
