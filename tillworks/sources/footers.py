"""Find the distinct schemas among Parquet files by reading only their footers."""

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.runtime import spread


def select_one_file_per_schema(uris: DataFrame) -> list[str]:
    """Return one file path per distinct schema, given a column of file URIs. Footers are read on the executors.

    A file that PyArrow cannot open, e.g. on a file system only Spark can access, is treated as having a unique schema.
    """

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read_schema_signature(uri: str) -> str:
            try:
                filesystem, path = fs.FileSystem.from_uri(
                    uri.replace("s3a://", "s3://", 1)
                )
                return str(
                    sorted(
                        (field.name, str(field.type))
                        for field in pq.read_schema(path, filesystem=filesystem)
                    )
                )
            except (OSError, pa.ArrowException):
                return uri

        for batch in batches:
            yield batch.append_column(
                "layout",
                [read_schema_signature(uri) for uri in batch["uri"].to_pylist()],
            )

    signatures = spread(uris.toDF("uri"), "uri").mapInArrow(
        read_footers, "uri string, layout string"
    )
    return sorted(
        unquote(uri)
        for _, uri in signatures.groupBy("layout").agg(F.min("uri")).collect()
    )
