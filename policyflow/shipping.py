"""Make this package importable in executor Python workers.

Pandas UDFs and ``mapInPandas`` functions are pickled by reference to their
module, so each Python worker must be able to import ``policyflow``.  When
the package is not installed on the executors, ``ship_package`` zips it once
per SparkContext and distributes it with ``SparkContext.addPyFile``.
"""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

_LOCK = threading.Lock()
_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    app = sc.applicationId
    with _LOCK:
        if app in _SHIPPED:
            return
        package_dir = os.path.dirname(os.path.abspath(__file__))
        root = os.path.dirname(package_dir)
        out_dir = tempfile.mkdtemp(prefix="policyflow-pkg-")
        archive = os.path.join(out_dir, "policyflow.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(package_dir):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, root))
        sc.addPyFile(archive)
        _SHIPPED.add(app)
