"""Collect operator row counts for every DataFrame a job writes, including materialized intermediate results."""

from collections.abc import Iterator

from pyspark import Accumulator
from pyspark.sql import DataFrame

from tests.plans import PlanRecorder


class Effort(PlanRecorder):
    """A recorder that runs plans to track peak operator rows, total shuffled rows and peak aggregate groups per task."""

    widest_step = shuffled_rows = groups_per_task = 0

    def add(self, df: DataFrame) -> DataFrame:
        """Execute a DataFrame, record its plan and row metrics, and return it unchanged."""
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
        for node in _iter_plan_nodes(execution.executedPlan()):
            output_rows = _metric(node, "numOutputRows")
            self.widest_step = max(self.widest_step, output_rows)
            self.shuffled_rows += _metric(node, "shuffleRecordsWritten")
            if output_rows and node.nodeName().endswith("Aggregate"):
                self.groups_per_task = max(
                    self.groups_per_task,
                    output_rows / node.execute().getNumPartitions(),
                )
        return super().add(df)


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator of rows read from it, even by jobs that write nothing."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator) -> Iterator:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def _iter_plan_nodes(plan) -> Iterator:
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_plan_nodes(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _iter_plan_nodes(plan.plan())
    else:
        yield plan
        children = plan.children()
        for i in range(children.size()):
            yield from _iter_plan_nodes(children.apply(i))


def _metric(node, name: str) -> int:
    metric = node.metrics().get(name)
    return metric.get().value() if metric.isDefined() else 0
