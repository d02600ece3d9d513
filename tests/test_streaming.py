"""Streams end in the same tables whatever the order of arrival, the batching and the stops in between."""

import os
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.comparing import assert_matches_sql, assert_rows, get_reference_sql
from tests.made_up import END, before_end, line
from tests.plans import recorded_plans
from tests.stages import Effort, with_read_counter
from tillworks.operators.tabulation import create_local_table
from tillworks.plans import streams
from tillworks.sources import files
from tillworks.streaming import episodes, intake, summaries
from tillworks.streaming.store import ConflictError, TableStore

STREAMED_TABLES = {
    streams.stream_line_intake: "transaction_lines",
    streams.stream_daily_sales: "transaction_lines",
    streams.stream_shopping_trips: "transaction_lines",
    streams.stream_churn_episodes: "transaction_lines",
    streams.stream_campaign_redemptions: "coupon_redemptions",
}


def append_input_file(folder, name: str, rows: list[dict]):
    """Add one more file to a table's folder and return its path."""
    inbox = folder / f"{name}.parquet"
    inbox.mkdir(parents=True, exist_ok=True)
    path = inbox / f"part-{len(os.listdir(inbox))}.parquet"
    pq.write_table(made_up.arrow_table(name, rows), path)
    return path


def inject_commit_failure(patch, folder, after_publishing: bool) -> None:
    """Make the stores under a folder stop just before or just after they commit."""
    publish = files.publish

    def stop(spark, path: str, content: bytes) -> None:
        is_stopped = path.startswith(str(folder))
        if after_publishing or not is_stopped:
            publish(spark, path, content)
        if is_stopped:
            raise OSError("stopped for the test")

    patch.setattr(files, "publish", stop)


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_shuffled_files_and_stops_on_both_sides_of_a_commit_change_nothing(
    spark, job, tmp_path, monkeypatch
):
    tables = made_up.awkward_tables()
    name = STREAMED_TABLES[job]
    rows, inputs = tables.pop(name), tmp_path / "in"
    for static, static_rows in tables.items():
        append_input_file(inputs, static, static_rows)

    def run():
        return job(spark, str(inputs), str(tmp_path / "out"), files_per_batch=1)

    append_input_file(inputs, name, rows[0::4])
    assert_matches_sql(run(), inputs, get_reference_sql(job))
    for part, after_publishing in ((1, False), (2, True)):
        append_input_file(inputs, name, rows[part::4])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            inject_commit_failure(patch, tmp_path, after_publishing)
            run()
    os.utime(append_input_file(inputs, name, rows[3::4]), (1e9, 1e9))
    assert_matches_sql(run(), inputs, get_reference_sql(job))
    assert TableStore(spark, tmp_path / "out").version == 4


def test_intake_keeps_one_copy_and_quarantines_the_rest(spark, tmp_path):
    listed = line(product_id=1)
    unlisted = line(product_id=2)
    append_input_file(tmp_path, "products", [{"product_id": 1}])
    for rows in ([listed, listed, unlisted], [listed, unlisted, unlisted]):
        append_input_file(tmp_path, "transaction_lines", rows)
        counts = streams.stream_line_intake(spark, str(tmp_path), tmp_path / "out")

    store = TableStore(spark, tmp_path / "out")
    assert_rows(counts, [(END.date(), 6, 4, 1, 1, 1.0)])
    assert_rows(store.read(intake.ACCEPTED), [listed.values()])
    set_aside = (
        store.read(intake.QUARANTINE).groupBy("product_id", "reason").sum("copies")
    )
    assert_rows(set_aside, [(1, "repeat", 2), (2, "repeat", 2), (2, "unlisted", 1)])


def add_to_trips(store: TableStore, lines) -> None:
    store.apply_once(
        f"batch-{store.version}", lambda _: summaries.update_trips(store, lines)
    )


@pytest.mark.background
def test_completing_trips_reads_a_batch_once(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    for products in (range(60), range(40, 100)):
        lines, reads = with_read_counter(
            made_up.table(
                spark, "transaction_lines", [line(product_id=n) for n in products]
            )
        )
        add_to_trips(store, lines)
        assert reads.value == 60
    assert_rows(
        store.read("trips"), [(1, 1, END.date(), END, END, 120, 120.0, 120, 100)]
    )


@pytest.mark.background
def test_a_huge_trip_is_totalled_without_shuffling_its_lines_twice(at_scale, tmp_path):
    store = TableStore(at_scale, tmp_path)
    one = made_up.table(at_scale, "transaction_lines", [line()])
    lines = one.selectExpr(
        "* EXCEPT (product_id)",
        "explode(sequence(1L, 80000) || sequence(1L, 40000)) AS product_id",
    )
    with recorded_plans(Effort) as effort:
        add_to_trips(store, lines)
    assert_rows(
        store.read("trips"),
        [(1, 1, END.date(), END, END, 120_000, 120_000.0, 120_000, 80_000)],
    )
    assert effort.shuffled_rows < 121_000


@pytest.mark.background
def test_trips_with_nulls_repeats_and_empty_batches_survive_merged_folders(
    spark, tmp_path
):
    store = TableStore(spark, tmp_path, merge_width=2)
    early = before_end(hours=1)
    unknown = line(
        None, None, transaction_timestamp=None, sales_value=None, quantity=None
    )
    batches = (
        [
            line(),
            line(),
            line(product_id=None),
            line(product_id=None),
            line(2, product_id=None),
            unknown,
            unknown,
        ],
        [],
        [line(at=early), line(product_id=2)],
        [line(product_id=2), line(product_id=None), line(2), unknown],
    )
    for rows in batches:
        add_to_trips(store, made_up.table(spark, "transaction_lines", rows))
    # A null matches nothing that is stored: as a product it counts once per batch, and as a key it starts afresh.
    known = [
        (1, 1, END.date(), early, END, 8, 8.0, 8, 4),
        (2, 1, END.date(), END, END, 2, 2.0, 2, 2),
    ]
    assert_rows(
        store.read("trips"), [*known, (None, None, None, None, None, 1, None, None, 1)]
    )


def test_trips_that_were_stored_with_a_row_per_product_are_completed(
    spark, tmp_path, monkeypatch
):
    store = TableStore(spark, tmp_path)
    with monkeypatch.context() as patch:
        patch.setattr(summaries, "TRIPS", replace(summaries.TRIPS, few_members=False))
        add_to_trips(store, made_up.table(spark, "transaction_lines", [line()]))
    add_to_trips(
        store, made_up.table(spark, "transaction_lines", [line(), line(product_id=2)])
    )
    assert_rows(store.read("trips"), [(1, 1, END.date(), END, END, 3, 3.0, 3, 2)])


def test_time_opens_an_episode_and_late_lines_shorten_split_and_withdraw_it(
    spark, tmp_path
):
    def episodes_after(*rows: dict) -> list[tuple]:
        append_input_file(tmp_path, "transaction_lines", list(rows))
        stored = (
            streams.stream_churn_episodes(spark, str(tmp_path), tmp_path / "out")
            .sort("last_purchase")
            .collect()
        )
        assert all(
            row.churned_at - row.last_purchase == timedelta(days=21) for row in stored
        )
        return [(row.silent_days, row.returned_at is not None) for row in stored]

    assert episodes_after(line(1, at=before_end(days=60))) == []
    assert episodes_after(line(2)) == [(60, False)]
    assert episodes_after(line(1, at=before_end(days=50))) == [(50, False)]
    assert episodes_after(line(1, at=before_end(days=21))) == [(29, True), (21, False)]
    assert (
        episodes_after(line(1, at=before_end(days=35)), line(1, at=before_end(days=20)))
        == []
    )


def test_a_stream_can_start_before_the_first_file(spark, tmp_path):
    (tmp_path / "transaction_lines.parquet").mkdir()
    assert streams.stream_daily_sales(spark, str(tmp_path), tmp_path / "out").isEmpty()
    append_input_file(tmp_path, "transaction_lines", [line(sales=2)])
    sales = streams.stream_daily_sales(spark, str(tmp_path), tmp_path / "out")
    assert_rows(sales, [(1, END.date(), 1, 1, 2.0, 0.0, 0.0)])


def test_deliveries_count_once_and_a_stop_leaves_the_last_table(
    either_session, awkward_tables, tmp_path, monkeypatch
):
    rows = made_up.awkward_tables()["transaction_lines"]
    folder = str(tmp_path / "households")
    delivered = [
        append_input_file(tmp_path / str(part), "transaction_lines", rows[part::3])
        for part in range(3)
    ]

    def merge(part: int):
        return streams.merge_household_delivery(
            either_session, str(tmp_path / str(part)), folder
        )

    previous = merge(2).collect()
    delivered[2].write_bytes(
        b"made unreadable for the test: an earlier delivery is never read again"
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_commit_failure(patch, tmp_path, after_publishing=False)
        merge(0)
    assert_rows(summaries.read_households(either_session, folder), previous)

    merge(0)
    merge(1)
    assert_matches_sql(
        merge(0), awkward_tables, get_reference_sql(streams.merge_household_delivery)
    )


def test_merging_folders_keeps_the_newest_rows_and_every_appended_one(spark, tmp_path):
    for batch in range(5):
        rows = create_local_table(
            spark,
            [("always", batch), (f"only-{batch}", batch)],
            "key string, batch int",
        )

        def write(store: TableStore) -> None:
            store.upsert("latest", rows, ["key"], "key")
            store.append("log", rows, "batch")

        assert TableStore(spark, tmp_path, merge_width=2).apply_once(
            f"a/*{batch}", write
        )

    store = TableStore(spark, tmp_path)
    assert not store.apply_once("a/*3", write)
    assert_rows(
        store.read("latest"),
        [("always", 4), *((f"only-{batch}", batch) for batch in range(5))],
    )
    assert store.read("log").count() == 10
    assert len(store.live_folders()) == 4


@pytest.mark.background
@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_a_partitioned_folder_is_streamed(spark, awkward_tables, job, tmp_path):
    for name, rows in made_up.awkward_tables().items():
        columns = {
            "transaction_lines": ["store_id"],
            "coupon_redemptions": ["campaign_id"],
        }.get(name)
        pq.write_to_dataset(
            made_up.arrow_table(name, rows),
            tmp_path / f"{name}.parquet",
            partition_cols=columns,
        )
    assert_matches_sql(
        job(spark, str(tmp_path)), awkward_tables, get_reference_sql(job)
    )


@pytest.mark.background
def test_a_delivery_is_known_by_its_files(spark, tmp_path):
    def merged_lines(inbox: str, name: str | None = None) -> int:
        return (
            streams.merge_household_delivery(spark, inbox, tmp_path / "out", name)
            .first()
            .transaction_frequency
        )

    inbox = tmp_path / "inbox"
    first = append_input_file(inbox, "transaction_lines", [line()] * 4)
    assert [
        merged_lines(str(inbox), "monday"),
        merged_lines(f"file://{inbox}/../inbox/"),
    ] == [4, 4]

    pq.write_table(
        made_up.arrow_table("transaction_lines", [line(basket=2), line(basket=3)]),
        first,
    )
    with pytest.raises(ConflictError, match="other content"):
        merged_lines(str(inbox), "monday")
    assert [merged_lines(str(inbox)), merged_lines(f"file://{inbox}")] == [6, 6]

    append_input_file(inbox, "transaction_lines", [line(basket=4)])
    with pytest.raises(ConflictError, match="only the new files"):
        merged_lines(str(inbox))


def test_small_batches_leave_no_scratch_and_rewrite_only_their_own_closed_episodes(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    create = files.create_scratch_folder
    scratch = []

    def note(owner, folder: str) -> None:
        scratch.extend([folder] * (owner is session))
        create(owner, folder)

    monkeypatch.setattr(files, "create_scratch_folder", note)
    store = TableStore(session, tmp_path)
    products = made_up.table(session, "products", [{"product_id": 1}])
    for household in range(4):
        rows = [line(household, at=before_end(days=30)), line(household)]
        lines = made_up.table(session, "transaction_lines", rows)
        store.apply_once(
            f"episodes-{household}", lambda _: episodes.update_episodes(store, lines)
        )
        store.apply_once(
            f"intake-{household}", lambda _: intake.take_in(store, lines, products)
        )

    assert scratch and not any(map(os.path.exists, scratch))
    assert (
        store.versions(episodes.CLOSED_EPISODES).count()
        == episodes.read_episodes(store).count()
        == 4
    )
