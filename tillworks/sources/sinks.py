"""Write a job's tables and models to its output folder."""

import logging
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tillworks.runtime import new_checkpoint_path, in_parallel, read_written_table

log = logging.getLogger(__name__)


class OutputSink:
    """Writes named Parquet tables and models to one folder. Reusing a name overwrites only that output."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else new_checkpoint_path(spark, "output")

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a table and read it back, so that downstream steps do not recompute it."""
        path = f"{self.folder}/{name}"
        df.write.option("partitionOverwriteMode", "static").parquet(
            path, "overwrite", partition_by
        )
        log.info("Wrote %s", path)
        return read_written_table(df, path)

    def write_all(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently, using each keyword as the table name."""

        def make_write_task(name: str) -> Callable[[], DataFrame]:
            return lambda: self.write(name, builders[name]())

        return dict(
            zip(builders, in_parallel(self.spark, *map(make_write_task, builders)))
        )

    def save_model(self, name: str, model: PipelineModel | None) -> None:
        """Save a model under ``name`` for use with ``PipelineModel.load``. No-op if no model was fitted."""
        if model is not None:
            path = f"{self.folder}/{name}"
            model.write().overwrite().save(path)
            log.info("Saved %s", path)
