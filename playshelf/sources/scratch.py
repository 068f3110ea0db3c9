"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from playshelf.session import is_local, switched_on
from playshelf.sources.folders import Folder

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_root(spark: SparkSession) -> Folder:
    """Return the root folder shared by all executors. Only local sessions may fall back to a temporary folder."""
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="playshelf-"))
        path = context.getCheckpointDir()
    return Folder(spark, path) / "playshelf"


def resolve_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the folder for a job's tables and checkpoints: ``path`` if given, else a new one under the shared root."""
    return (
        Folder(spark, path)
        if path
        else get_shared_root(spark) / f"run-{uuid.uuid4().hex}"
    )


def materialize(frame: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write a DataFrame as Parquet to ``folder`` (shared scratch storage by default) and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate size statistics.
    """
    folder = folder or get_shared_root(frame.sparkSession).temporary("step") / "rows"
    frame.write.parquet(folder.path)
    return folder.read(frame.schema)


def materialize_and_release(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but have Spark clean up the DataFrame's shuffle files immediately.

    Use this when large shuffles produce a small result and the next step needs the disk space.
    """
    with switched_on(frame.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(frame)


def observe_metrics(
    frame: DataFrame, **measures: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to a DataFrame. Return it with the Observation that holds them after an action runs."""
    observation = Observation()
    return (
        frame.observe(
            observation, *[metric.alias(name) for name, metric in measures.items()]
        ),
        observation,
    )


def materialize_and_measure(
    frame: DataFrame, **measures: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics collected in the same pass."""
    observed_df, observation = observe_metrics(frame, **measures)
    return materialize(observed_df), observation.get
