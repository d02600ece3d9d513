"""Write web pages to WARC archives with payload deduplication, and read them back."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    expr,
    format_string,
    length,
    lit,
    make_valid_utf8,
    map_from_arrays,
    md5,
    regexp_replace,
    sha1,
    struct,
    to_json,
    when,
)

from tillworks.llm.columns import text_or_empty
from tillworks.llm.shipping import ship_package
from tillworks.llm.warc.source import (
    COLUMN_TYPES,
    FILE_BYTES,
    PARTITION_BYTES,
    WarcDataSource,
    build_schema,
)
from tillworks.runtime import materialize
from tillworks.sources import files

# The WARC profile for a revisit record whose payload is identical to that of an earlier response.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PAGE_ID = "WARC-Page-ID"

_REGISTERED_CONF_KEY = "spark.tillworks.warc.registered"


def register(spark: SparkSession) -> None:
    """Register ``format("warc")`` for the session and current thread, and enable Python data source filter pushdown."""
    # Spark resolves Python data sources from the thread's active session, not the reader's or writer's session.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    if not spark.conf.get(_REGISTERED_CONF_KEY, None):
        ship_package(spark)
        spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
        spark.dataSource.register(WarcDataSource)
        spark.conf.set(_REGISTERED_CONF_KEY, "true")


def read_records(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMN_TYPES),
    partition_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Read one row per record under ``path``. Omit ``http_head`` and ``payload`` from ``columns`` to read only headers.

    Missing headers are null, a folder without archives returns no rows, and a corrupt file raises an error naming it.
    Spark keeps one set of pushed-down predicates per loaded DataFrame, so call this again for each scan in a query.
    """
    register(spark)
    schema = build_schema(dict.fromkeys([*columns, "content_length"]))
    reader = (
        spark.read.format("warc")
        .schema(schema)
        .option("partitionBytes", partition_bytes)
    )
    # Push down an always-true predicate, because a query with none would inherit the previous query's predicates.
    return (
        reader.load(files.qualified_uri(spark, path))
        .filter("content_length >= 0")
        .select(*columns)
    )


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> None:
    """Append one record per page to ``folder``, with the UTF-8 HTML as payload, dated ``captured_at`` (default: now).

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest integer key is
    written as a response, and the rest as revisits that refer to it and omit the payload. Other pages are responses.

    Null HTML becomes an empty payload. Null keys sort first, and the header for a null key or URL is omitted. Rows tied
    for the largest key are all responses, and duplicate rows produce duplicate records. Other columns are ignored.
    """
    spark = pages.sparkSession
    register(spark)
    captures = pages.select(
        col(key).cast("bigint").alias("key"),
        make_valid_utf8(col(url).cast("string")).alias("url"),
        text_or_empty(html).cast("binary").alias("payload"),
    ).withColumn("digest", sha1("payload"))
    originals = (
        captures.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("key", "url")).alias("original"), count("*").alias("captures")
        )
        .filter("captures > 1")
    )
    is_revisit = expr("original IS NOT NULL AND NOT key <=> original.key")
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(struct("key", "url")),
        "WARC-Date": lit(
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(col("original"))),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
        _PAGE_ID: col("key").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    http_head = format_string(_HTTP_HEAD, length("payload")).cast("binary")
    records = captures.join(materialize(originals), "digest", "left").select(
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        when(is_revisit, http_head)
        .otherwise(concat(http_head, "payload"))
        .alias("block"),
    )
    records.write.format("warc").option("fileBytes", file_bytes).mode("append").save(
        files.qualified_uri(spark, folder)
    )


def _record_id(page: Column) -> Column:
    """Build a deterministic name-based UUID, so a revisit can reference a response that has not been written yet."""
    name_hash = md5(concat(to_json(page), "digest"))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def read_pages(spark: SparkSession, folder: str, with_html: bool = True) -> DataFrame:
    """Read one row per archived page, resolving each revisit to its original response.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the original page ID, for revisits), ``payload_bytes``
    and ``payload_digest`` (hex SHA-1) computed from the payload as read, and ``html`` if ``with_html`` is set.
    If a revisit's response is not in the folder, the columns derived from that response are null.
    """
    page_cols = (
        col("headers")[_PAGE_ID.lower()].cast("bigint").alias("page_id"),
        col("target_uri").alias("url"),
    )
    payload_cols = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha1("payload"),
    }
    if with_html:
        payload_cols["html"] = col("payload").cast("string")

    def read_by_type(record_type: str, *columns: str) -> DataFrame:
        records = read_records(
            spark, folder, ("record_type", "target_uri", "headers", *columns)
        )
        return records.filter(col("record_type") == record_type).select(
            *page_cols, "record_type", *columns
        )

    responses = materialize(
        read_by_type("response", "record_id", "payload")
        .withColumns(payload_cols)
        .drop("payload")
    )
    originals = responses.select(
        "record_id", col("page_id").alias("refers_to"), *payload_cols
    )
    revisits = read_by_type("revisit", "refers_to").withColumnRenamed(
        "refers_to", "record_id"
    )
    resolved = revisits.join(
        materialize(originals.dropDuplicates(["record_id"])), "record_id", "left"
    )
    return resolved.unionByName(responses, allowMissingColumns=True).drop("record_id")
