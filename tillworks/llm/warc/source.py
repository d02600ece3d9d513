"""The ``warc`` Spark data source, for any file system supported by PyArrow.

The reader packs whole files into partitions. Predicates on header columns are pushed down and evaluated before a
record's block is read, and blocks are only decoded if the schema includes ``http_head`` or ``payload``.

The writer expects ``headers`` and ``block`` columns. Tasks write hidden staging files, and only those from successful
attempts are renamed on commit, so failed or retried tasks leave no duplicate records. Files are never overwritten.
"""

import io
import operator
import posixpath
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.llm.warc import records

# Maps each header column to its WARC header name.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "content_length": "content-length",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
COLUMN_TYPES = dict.fromkeys(HEADER_COLUMNS, "string") | {
    "content_length": "bigint",
    "headers": "map<string, string>",
    "file": "string",
    "http_head": "binary",
    "payload": "binary",
}

# Defaults for the ``partitionBytes`` read option and the ``fileBytes`` write option.
PARTITION_BYTES, FILE_BYTES = 32 << 20, 128 << 20

_BATCH_ROWS, _BATCH_BYTES = 4096, 4 << 20
_BUFFER_BYTES = 1 << 20

_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, values: value in values
    or (None if None in values else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


class WarcDataSource(api.DataSource):
    """Data source for a ``.warc`` or ``.warc.gz`` file, or a folder of them, with one row per record."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return build_schema(COLUMN_TYPES)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            self.options["path"],
            schema,
            int(self.options.get("partitionBytes", PARTITION_BYTES)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are only appended to; write to a new folder instead"
            )
        return WarcWriter(
            self.options["path"], int(self.options.get("fileBytes", FILE_BYTES))
        )


def build_schema(columns: Iterable[str]) -> str:
    """Build the DDL schema string for reading only the given columns."""
    return ", ".join(f"{column} {COLUMN_TYPES[column]}" for column in columns)


class WarcReader(api.DataSourceReader):
    """Reads the records whose headers match the pushed-down predicates."""

    def __init__(self, uri: str, schema: StructType, partition_bytes: int):
        self.uri = uri
        self.schema = schema
        self.partition_bytes = partition_bytes
        self.predicates: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        self.predicates = [
            predicate for predicate in filters if _is_header_predicate(predicate)
        ]
        return [
            predicate for predicate in filters if not _is_header_predicate(predicate)
        ]

    def partitions(self) -> list[api.InputPartition]:
        filesystem, path = fs.FileSystem.from_uri(self.uri)
        archives = [filesystem.get_file_info(path)]
        if not archives[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            archives = [
                file
                for file in entries
                if file.is_file and file.path.endswith((".warc", ".warc.gz"))
            ]
        groups, group_bytes = [[]], 0
        for file in sorted(archives, key=lambda file: (-file.size, file.path)):
            if groups[-1] and group_bytes + file.size > self.partition_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(file.path)
            group_bytes += file.size
        return [api.InputPartition(paths) for paths in groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        rows, buffered_bytes = [], 0
        for row in self._rows(partition.value):
            rows.append(row)
            buffered_bytes += len(row.get("payload", b""))
            if len(rows) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, paths: list[str]) -> Iterator[dict]:
        filesystem, _ = fs.FileSystem.from_uri(self.uri)
        needs_block = not {"http_head", "payload"}.isdisjoint(self.schema.names)
        for path in paths:
            with io.BufferedReader(
                filesystem.open_input_file(path), _BUFFER_BYTES
            ) as file:
                try:
                    for headers, read_block in records.scan_records(file):
                        row = {
                            column: headers.get(name)
                            for column, name in HEADER_COLUMNS.items()
                        }
                        row.update(
                            content_length=int(row["content_length"]),
                            headers=headers,
                            file=path,
                        )
                        if all(
                            _evaluate_predicate(predicate, row)
                            for predicate in self.predicates
                        ):
                            if needs_block:
                                row["http_head"], row["payload"] = records.split_block(
                                    headers, read_block()
                                )
                            yield row
                except (records.WarcError, EOFError) as error:
                    raise records.WarcError(f"{path}: {error}") from error


def _is_header_predicate(predicate: api.Filter) -> bool:
    if isinstance(predicate, api.Not):
        return _is_header_predicate(predicate.child)
    is_supported = isinstance(
        predicate, (api.IsNull, api.IsNotNull, api.EqualNullSafe, *_COMPARISONS)
    )
    return is_supported and predicate.attribute[0] in HEADER_COLUMNS


def _evaluate_predicate(
    predicate: api.Filter, row: Mapping[str, object]
) -> bool | None:
    """Evaluate a predicate against a row using SQL three-valued logic."""
    if isinstance(predicate, api.Not):
        result = _evaluate_predicate(predicate.child, row)
        return None if result is None else not result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, api.IsNull | api.IsNotNull):
        return (value is None) == isinstance(predicate, api.IsNull)
    if isinstance(predicate, api.EqualNullSafe):
        return value == predicate.value
    return (
        None
        if value is None or predicate.value is None
        else _COMPARISONS[type(predicate)](value, predicate.value)
    )


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes each partition as gzipped WARC files with a target size of ``file_bytes``."""

    def __init__(self, uri: str, file_bytes: int):
        self.uri, self.file_bytes = uri, file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, folder = fs.FileSystem.from_uri(self.uri)
        filesystem.create_dir(folder)
        members = (
            records.pack(dict(headers.as_py() or ()), block.as_py() or b"")
            for batch in iterator
            for headers, block in zip(batch["headers"], batch["block"])
        )
        file_names = []
        for first_member in members:
            file_names.append(f"part-{uuid.uuid4().hex}.warc.gz")
            with filesystem.open_output_stream(
                _staging_path(folder, file_names[-1]), None, _BUFFER_BYTES
            ) as file:
                bytes_written = file.write(first_member)
                while bytes_written < self.file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += file.write(member)
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, folder = fs.FileSystem.from_uri(self.uri)
        filesystem.create_dir(folder)
        for name in _get_written_file_names(messages):
            filesystem.move(_staging_path(folder, name), posixpath.join(folder, name))

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, folder = fs.FileSystem.from_uri(self.uri)
        for name in _get_written_file_names(messages):
            filesystem.delete_file(_staging_path(folder, name))


def _staging_path(folder: str, name: str) -> str:
    return posixpath.join(folder, f".{name}.draft")


def _get_written_file_names(messages: list[_WarcCommitMessage | None]) -> list[str]:
    return [name for message in messages if message for name in message.names]
