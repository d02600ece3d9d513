"""An atomic, idempotent Parquet sink for ``foreachBatch`` and file deliveries.

Each batch writes its rows to new folders, then publishes a small commit file that lists the live folders. Readers use
the latest commit, so a partially written batch has no effect, and a replayed batch is detected by its name. Files are
never overwritten or deleted. A store supports only one writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from tillworks.operators.ordering import top_k_per_group
from tillworks.operators.tabulation import union_by_name
from tillworks.runtime import lookup_side, scratch_scope
from tillworks.sources import files

log = logging.getLogger(__name__)


class ConflictError(ValueError):
    """Raised when a batch is neither entirely new nor an exact replay of a committed batch."""


class TableStore:
    """The tables in ``folder`` as of the latest commit.

    Upserts are merge-on-read: only changed rows are written, and reads select the latest row per key. When a table's
    last ``merge_width`` folders each hold the same number of batches, they are compacted into one. This keeps reads
    cheap while rewriting each row only a logarithmic number of times.
    """

    def __init__(self, spark: SparkSession, folder: str, merge_width: int = 8):
        self.spark = spark
        self.folder = str(folder)
        self._merge_width = merge_width
        self._load()

    def _load(self) -> None:
        latest_commit_path = files.find_last_glob_match(
            self.spark, f"{self.folder}/commits/*.json"
        )
        commit = (
            json.loads(files.read_text(self.spark, latest_commit_path))
            if latest_commit_path
            else {"version": 0, "tables": {}}
        )
        self.version, self._tables = commit["version"], commit["tables"]

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def read(self, table: str, matching: DataFrame | None = None) -> DataFrame:
        """Return a table's current rows. If ``matching`` is given, filter to its keys before ranking row versions."""
        key_filter = (
            None
            if matching is None
            else lookup_side(matching.select(*self._tables[table]["keys"]).distinct())
        )
        return self._current_rows(table, self._tables[table]["parts"], key_filter)

    def versions(self, table: str) -> DataFrame:
        """Return a table's stored rows, including superseded ones. Unlike ``read``, this never blocks filter pushdown."""
        return self._open(table, self._tables[table]["parts"])

    def live_folders(self) -> list[str]:
        """Return the data folders in the current commit. All others are superseded or uncommitted and can be vacuumed."""
        return [
            f"{self.folder}/{part['path']}"
            for table in self._tables.values()
            for part in table["parts"]
        ]

    def apply_once(
        self,
        batch_name: str,
        update_fn: Callable[["TableStore"], None],
        digest: str | None = None,
    ) -> bool:
        """Run ``update_fn`` and commit its writes, unless ``batch_name`` is already committed. Return whether it ran.

        ``digest`` is a hash of the batch's input. Reusing a committed name with a different digest raises
        ``ConflictError``. Scratch tables created by ``update_fn`` are removed afterwards.
        """
        suffix = f"-{quote(batch_name, safe='')}.json"
        if existing_commit_path := files.find_last_glob_match(
            self.spark, f"{self.folder}/commits/{'?' * 12}{suffix}"
        ):
            if digest and json.loads(
                files.read_text(self.spark, existing_commit_path)
            ).get("content") not in (None, digest):
                raise ConflictError(
                    f"{batch_name} was committed to {self.folder} with other content"
                )
            log.warning("Skipped %s: it is in %s already", batch_name, self.folder)
            return False
        try:
            with scratch_scope(self.spark):
                update_fn(self)
            commit = json.dumps(
                {"version": self.version + 1, "tables": self._tables, "content": digest}
            )
            files.publish(
                self.spark,
                f"{self.folder}/commits/{self.version + 1:012d}{suffix}",
                commit.encode(),
            )
        finally:
            self._load()
        return True

    def append(self, table: str, df: DataFrame, cluster_by: str) -> DataFrame:
        """Append rows and return them as written. Compaction sorts by ``cluster_by`` to enable data skipping."""
        return self.upsert(table, df, [], cluster_by)

    def upsert(
        self, table: str, df: DataFrame, keys: Sequence[str], cluster_by: str
    ) -> DataFrame:
        """Like ``append``, but each row replaces any stored row with the same keys."""
        metadata = self._tables.setdefault(
            table, {"schema": df.schema.jsonValue(), "keys": list(keys), "parts": []}
        )
        parts = metadata["parts"]
        width = self._merge_width
        new_part = self._write(table, df, batches=1)
        parts.append(new_part)
        while len(parts) >= width and parts[-width]["batches"] == parts[-1]["batches"]:
            compacted = self._current_rows(table, parts[-width:]).repartitionByRange(
                cluster_by, *(keys or df.columns)
            )
            parts[-width:] = [
                self._write(
                    table,
                    compacted.sortWithinPartitions(cluster_by),
                    parts[-1]["batches"] * width,
                )
            ]
        return self._current_rows(table, [new_part])

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace the table's entire contents with ``df``."""
        self._tables[table] = {
            "schema": df.schema.jsonValue(),
            "keys": [],
            "parts": [self._write(table, df, 1)],
        }

    def _write(self, table: str, df: DataFrame, batches: int) -> dict:
        path = f"{table}/{self.version + 1:012d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(f"{self.folder}/{path}")
        return {"path": path, "batches": batches}

    def _open(self, table: str, parts: list[dict]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(self._tables[table]["schema"])
        )
        return reader.parquet(*(f"{self.folder}/{part['path']}" for part in parts))

    def _current_rows(
        self, table: str, parts: list[dict], key_filter: DataFrame | None = None
    ) -> DataFrame:
        keys = self._tables[table]["keys"]
        if not keys:
            return self._open(table, parts)
        df = union_by_name(
            *(
                self._open(table, [part]).withColumn("_part", lit(i))
                for i, part in enumerate(parts)
            )
        )
        if key_filter is not None:
            df = df.join(key_filter, keys, "left_semi").select(*df.columns)
        if len(parts) > 1:
            df = top_k_per_group(df, 1, keys, [desc("_part")], "_rank")
        return df.drop("_part", "_rank")
