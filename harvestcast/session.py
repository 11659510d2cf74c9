"""Making the library importable on executors.

Grouped pandas steps run library functions inside Python workers.  On a
cluster those workers do not see the driver's files, so the package is
zipped once per Spark context and shipped with ``addPyFile``, which copies
it from the driver to every executor.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``harvestcast`` importable by this session's Python workers."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="harvestcast-"), "harvestcast.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in root:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(pkg_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(key)


def task_slots(spark: SparkSession) -> int:
    """Partitions for a Python-heavy grouped step: two per task slot.

    Adaptive execution would coalesce a small input (model summaries, a
    few thousand series) into a single partition, leaving one Python worker
    to fit every series; an explicit count tied to the cluster's cores keeps
    the fits spread out without starting hundreds of near-empty Python tasks.
    The count differs from ``spark.sql.shuffle.partitions``: an equal count
    would let the planner fold the repartition into an upstream exchange,
    which adaptive execution may then coalesce.
    """
    n = 2 * max(1, spark.sparkContext.defaultParallelism)
    if str(n) == spark.conf.get("spark.sql.shuffle.partitions", "200"):
        n += 1
    return n
