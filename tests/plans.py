"""Record the physical plan of every DataFrame a job writes, including materialized intermediate results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.streaming import DataStreamWriter


class PlanRecorder(list[str]):
    """A list of recorded physical plans, stored as strings."""

    def add(self, df: DataFrame) -> DataFrame:
        """Record the physical plan of a DataFrame and return the DataFrame unchanged."""
        self.append(df._jdf.queryExecution().sparkPlan().toString())
        return df

    def scans_of(self, table_name: str) -> int:
        """Count the scans of an input table across all recorded plans."""
        return sum(plan.count(f"/{table_name}.parquet") for plan in self)

    def assert_none_has(self, *node_names: str) -> None:
        """Assert that no plan contains any of the node names, reporting the first plan that does."""
        for plan in self:
            assert not any(node_name in plan for node_name in node_names), plan


_active_recorder: ContextVar[PlanRecorder | None] = ContextVar(
    "recording", default=None
)


def capture_write_plans(monkeypatch: pytest.MonkeyPatch) -> None:
    """Patch writes to add their plans to the current thread's recorder, or that of the thread defining the stream."""
    original_write = ClassicDataFrame.write.fget
    original_foreach_batch = DataStreamWriter.foreachBatch

    def patched_write(df: DataFrame):
        recorder = _active_recorder.get()
        return original_write(df if recorder is None else recorder.add(df))

    def patched_foreach_batch(
        writer: DataStreamWriter, batch_func: Callable
    ) -> DataStreamWriter:
        return original_foreach_batch(writer, partial(copy_context().run, batch_func))

    monkeypatch.setattr(ClassicDataFrame, "write", property(patched_write))
    monkeypatch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)


@contextmanager
def recorded_plans(kind: type[PlanRecorder] = PlanRecorder) -> Iterator[PlanRecorder]:
    """Record the plans of all DataFrames written inside the `with` block."""
    token = _active_recorder.set(kind())
    try:
        yield _active_recorder.get()
    finally:
        _active_recorder.reset(token)
