"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

#: Time zone that every stored instant is read and written in.
SESSION_ZONE = "UTC"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone so that instants render as UTC.

    The operational store writes bare UTC text; all local-time reporting is
    done explicitly with ``from_utc_timestamp`` so the session zone only
    governs how instants are printed and compared with wall clocks.
    """
    spark.conf.set("spark.sql.session.timeZone", SESSION_ZONE)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and stream state.

    Uses ``spark.checkpoint.dir`` as the cluster names it.  Only a local
    session without that setting gets a fresh private folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="voltwell-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of a local session.

    Jobs with Arrow-batched Python functions need ``voltwell`` on the
    workers.  On a cluster, pass the package with ``--py-files``; a local
    session gets a zip of the installed package once per application.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED or not spark.sparkContext.master.startswith("local"):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="voltwell-pkg-"), "voltwell.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for base, _, files in os.walk(package):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
