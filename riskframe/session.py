"""Session helpers: building a session and finding a shared folder for outputs.

Jobs that write tables (feature tables, reports, models, stream sinks) put them
under the folder the cluster names in ``spark.checkpoint.dir``. That folder must
be on shared storage so that a lost executor or a restarted job still finds
what was written. Only a local-mode session without that setting gets a fresh
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def build_session(app_name: str = "riskframe", master: str | None = None,
                  shuffle_partitions: int | None = None, driver_memory: str | None = None
                  ) -> SparkSession:
    """Return a session with the settings the library relies on.

    ANSI mode stays on (divisions use ``try_divide``), timestamps are read in UTC,
    adaptive execution may coalesce partitions and split skewed joins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for outputs and lineage cuts.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder). In local
    mode without one, a new folder is made once per application and also set as
    the checkpoint folder, so ``DataFrame.checkpoint`` works the same way.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder on shared storage")
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        root = tempfile.mkdtemp(prefix="riskframe-")
        sc.setCheckpointDir(root)
        _LOCAL_ROOTS[app] = root
    return _LOCAL_ROOTS[app]


def output_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root for one written table."""
    return f"{shared_root(spark)}/riskframe-output/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
