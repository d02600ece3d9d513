"""Incremental aggregates over transaction lines, each with one exact distinct count."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
)

from tillworks.analytics.churn import with_churn
from tillworks.functions.numbers import cents, cents_to_dollars
from tillworks.operators.tabulation import union_by_name
from tillworks.runtime import materialize, shuffle_partitions
from tillworks.streaming.pruning import build_pruning_filter, filter_to_batch_baskets
from tillworks.streaming.store import ConflictError, TableStore

DELIVERED_FILES = "delivered_files"

_MERGES = {
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "money": lambda amount: cents_to_dollars(F.sum(cents(amount))),
}
_ROWS_PER_RUN = 50_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IncrementalAggregate:
    """A stored aggregate grouped by ``keys``, holding the ``measures`` and a distinct count of ``member``.

    Each measure is merged with 'sum', 'min', 'max' or 'money' (for dollar amounts), all independent of batch order.
    Previously seen members are tracked in a second table, which each batch prunes by its own ``cluster_by`` range.
    ``basket_id`` must be the member or one of the keys.

    With ``few_members``, the members a batch adds to a group are stored in a single row, so the batch is aggregated
    only once. Members per group must stay bounded as the data grows, and the keys must include ``basket_id`` and
    ``cluster_by``. A retried task must see the batch's rows in the same order, which holds for file sources.
    """

    table: str
    keys: tuple[str, ...]
    measures: Mapping[str, str]
    member: str
    member_count: str
    cluster_by: str
    few_members: bool = False

    def update(self, store: TableStore, rows: DataFrame) -> None:
        """Merge ``rows`` into the aggregate. They must contain the key, member and measure columns."""
        members_table = f"{self.table}_members"
        member_keys = [*self.keys, self.member]
        # A store created with one row per member keeps that layout.
        if self.few_members and members_table not in store:
            self._update_by_group(store, rows)
            return
        is_clustered = self.cluster_by in self.keys
        members = (
            rows.groupBy(*member_keys)
            .agg(*self._merges())
            .withColumn("is_new", lit(True))
        )
        previous = None
        if self.table in store:
            pruning_filter = build_pruning_filter(rows, self.cluster_by)
            history = filter_to_batch_baskets(
                store.read(members_table).filter(pruning_filter & col("is_new")), rows
            )
            known_members = history.selectExpr(*member_keys, "true AS is_known")
            members = (
                members.join(known_members, member_keys, "left")
                .withColumn("is_new", isnull("is_known"))
                .drop("is_known")
            )
            previous = store.read(self.table).filter(
                pruning_filter if is_clustered else lit(True)
            )

        members = store.append(members_table, members, self.cluster_by)
        partial_aggs = members.selectExpr(
            *self.keys, *self.measures, f"bigint(is_new) AS {self.member_count}"
        )
        if previous is not None:
            partial_aggs = union_by_name(
                partial_aggs,
                previous.join(
                    members.select(*self.keys).distinct(), list(self.keys), "left_semi"
                ),
            )
        store.upsert(
            self.table,
            self._totals(partial_aggs),
            self.keys,
            self.cluster_by if is_clustered else self.keys[0],
        )

    def _update_by_group(self, store: TableStore, rows: DataFrame) -> None:
        sets_table = f"{self.table}_member_sets"
        keys = list(self.keys)
        # collect_set sorts a task's entire input, so split the batch into smaller partitions first. Salting by blocks
        # of consecutive rows spreads a skewed group across partitions without an extra pass to detect it.
        salt = floor(monotonically_increasing_id() / _ROWS_PER_RUN)
        repartitioned = rows.repartition(2 * shuffle_partitions(rows), *keys, salt)
        member_exprs = collect_set(self.member).alias("members"), bool_or(
            isnull(self.member)
        ).alias("has_null")
        groups = repartitioned.groupBy(*keys).agg(*self._merges(), *member_exprs)
        previous = None
        if self.table in store:
            groups = materialize(groups)
            pruning_filter = build_pruning_filter(groups, self.cluster_by)
            history = filter_to_batch_baskets(
                store.read(sets_table).filter(pruning_filter), groups
            )
            known_members = history.groupBy(*keys).agg(
                flatten(collect_list("members")).alias("known")
            )
            new_members = array_except("members", coalesce("known", array()))
            groups = (
                groups.join(known_members, keys, "left")
                .withColumn("members", new_members)
                .drop("known")
            )
            previous = store.read(self.table).filter(pruning_filter)

        groups = store.append(sets_table, groups, self.cluster_by)
        updates = groups.selectExpr(
            *keys,
            *self.measures,
            f"size(members) + bigint(has_null) AS {self.member_count}",
        )
        if previous is not None:
            updates = self._totals(
                union_by_name(updates, previous.join(groups, keys, "left_semi"))
            )
        store.upsert(self.table, updates, keys, self.cluster_by)

    def _totals(self, parts: DataFrame) -> DataFrame:
        return parts.groupBy(*self.keys).agg(
            *self._merges(), F.sum(self.member_count).alias(self.member_count)
        )

    def _merges(self) -> list[Column]:
        return [
            _MERGES[agg_type](name).alias(name)
            for name, agg_type in self.measures.items()
        ]


DAILY_SALES = IncrementalAggregate(
    table="daily_sales",
    keys=("store_id", "sale_date"),
    measures={
        "lines": "sum",
        "sales": "money",
        "retail_discounts": "money",
        "coupon_discounts": "money",
    },
    member="basket_id",
    member_count="baskets",
    cluster_by="sale_date",
)

TRIPS = IncrementalAggregate(
    table="trips",
    keys=("household_id", "basket_id", "trip_date"),
    measures={
        "started_at": "min",
        "ended_at": "max",
        "lines": "sum",
        "trip_value": "money",
        "total_items": "sum",
    },
    member="product_id",
    member_count="unique_products",
    cluster_by="trip_date",
    few_members=True,
)

HOUSEHOLDS = IncrementalAggregate(
    table="households",
    keys=("household_id",),
    measures={
        "total_spend": "money",
        "transaction_frequency": "sum",
        "last_purchase": "max",
    },
    member="basket_id",
    member_count="baskets",
    cluster_by="basket_id",
)


def update_daily_sales(store: TableStore, lines: DataFrame) -> None:
    """Merge transaction lines into the sales totals per store and day, no matter how late they arrive."""
    rows = lines.selectExpr(
        "store_id",
        "to_date(transaction_timestamp) AS sale_date",
        "basket_id",
        "1L AS lines",
        "sales_value AS sales",
        "retail_disc AS retail_discounts",
        "coupon_disc AS coupon_discounts",
    )
    DAILY_SALES.update(store, rows)


def update_trips(store: TableStore, lines: DataFrame) -> None:
    """Upsert the shopping trips that the transaction lines belong to."""
    rows = lines.selectExpr(
        "household_id",
        "basket_id",
        "to_date(transaction_timestamp) AS trip_date",
        "product_id",
        "transaction_timestamp AS started_at",
        "transaction_timestamp AS ended_at",
        "1L AS lines",
        "sales_value AS trip_value",
        "quantity AS total_items",
    )
    TRIPS.update(store, rows)


def merge_batch(
    lines: DataFrame,
    delivery_name: str | None,
    folder: str,
    listing: DataFrame | None = None,
) -> None:
    """Merge a delivery of lines into the household table in ``folder``, or warn and skip it if already merged.

    A delivery is identified by its name, its file ``listing``, or both. Raises ``ConflictError`` if a committed
    name is reused with different files, or if the delivery mixes new and previously merged files.
    """
    if delivery_name is None and listing is None:
        raise ValueError("A delivery needs a name or a listing of its files")
    rows = lines.selectExpr(
        "household_id",
        "basket_id",
        "sales_value AS total_spend",
        "1L AS transaction_frequency",
        "transaction_timestamp AS last_purchase",
    )

    def merge_delivery(store: TableStore) -> None:
        if listing is None or _record_new_files(store, listing):
            HOUSEHOLDS.update(store, rows)

    digest_expr = (
        "format_string('%d-files-%016x', count(*), zeroifnull(bit_xor(xxhash64(*))))"
    )
    digest = None if listing is None else listing.selectExpr(digest_expr).first()[0]
    TableStore(lines.sparkSession, folder).apply_once(
        delivery_name or digest, merge_delivery, digest
    )


def _record_new_files(store: TableStore, listing: DataFrame) -> bool:
    """Record the files as merged and return True, or return False if earlier deliveries already included them all."""
    if DELIVERED_FILES in store and (
        duplicate_file := listing.intersect(store.read(DELIVERED_FILES)).first()
    ):
        if not listing.subtract(store.read(DELIVERED_FILES)).isEmpty():
            raise ConflictError(
                f"{duplicate_file.path} was merged with an earlier delivery; offer only the new files"
            )
        log.warning("Skipped a delivery: its files are in %s already", store.folder)
        return False
    store.append(DELIVERED_FILES, listing, "path")
    return True


def read_households(spark: SparkSession, folder: str) -> DataFrame:
    """Read the household table and add the churn label.

    The label can change for households with no new lines, so it is computed at read time to avoid rewriting their rows.
    """
    return with_churn(TableStore(spark, folder).read(HOUSEHOLDS.table)).selectExpr(
        "household_id",
        "total_spend",
        "transaction_frequency",
        "baskets",
        "total_spend / baskets AS avg_basket_size",
        "last_purchase",
        "churn",
    )
