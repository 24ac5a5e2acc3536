"""Session helpers: where jobs keep their stages and checkpoints.

Jobs never pick a machine-local folder.  Stages, stream checkpoints and
lineage cuts live under the session's checkpoint directory
(``spark.checkpoint.dir``), which a cluster points at shared storage.  Where a
local session has none, :func:`work_root` sets one under the SQL warehouse
directory; on a cluster it refuses to guess.
"""

from __future__ import annotations

import uuid
from types import ModuleType

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's stages and checkpoints."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_marketframe_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under :func:`work_root` for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Reliable checkpoints survive the loss of the executors that computed
    them, unlike local checkpoints.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_by_value(*modules: ModuleType) -> None:
    """Serialize the code of ``modules`` into the tasks that use it.

    Python UDFs then run on executors that do not have this package
    installed; shipping it with ``--py-files`` works as well.
    """
    for module in modules:
        cloudpickle.register_pickle_by_value(module)
