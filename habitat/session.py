"""Session settings and the shared work folder the jobs write under."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC clock for event time and hour buckets, adaptive
# execution for shuffle sizing and skew, and Arrow for the few pandas steps.
# The payload decoder generates large methods; HotSpot leaves methods over 8 KB
# of bytecode interpreted unless told otherwise, so the JVMs compile them.
JVM_OPTIONS = "-XX:-DontCompileHugeMethods"
RECOMMENDED_CONF: dict[str, str] = {
    "spark.driver.extraJavaOptions": JVM_OPTIONS,
    "spark.executor.extraJavaOptions": JVM_OPTIONS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "habitat",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended settings applied.

    On a cluster, pass no master and let ``spark-submit`` decide.  ``conf``
    overrides or extends the defaults (for example ``spark.checkpoint.dir``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut long lineages and keep streaming state there, so on a cluster it
    must be a folder every executor can reach (HDFS, object storage or a
    shared mount) and it is never invented.  Only a local-mode session without
    the setting gets a fresh temporary folder, since there the driver machine
    is the whole cluster.
    """
    sc = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        value = tempfile.mkdtemp(prefix="habitat-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(value)
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``SparkContext`` use the configured checkpoint folder and return it."""
    return checkpoint_dir(spark)


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A folder for one job's outputs over one source, under the shared folder.

    The source path is hashed into the name so outputs and streaming
    checkpoints of different inputs never mix.
    """
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/habitat/{job}/{tag}"
