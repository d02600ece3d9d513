"""Check that join fan-out, shuffle volume and per-task group counts stay bounded. All data is synthetic."""

import random
from datetime import date

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, explode, expr, lit, sequence, when

from tests.comparing import assert_rows
from tests.made_up import END, before_end, line, table
from tests.plans import recorded_plans
from tests.stages import Effort, with_read_counter
from tillworks.analytics import attribution, personalisation, quality
from tillworks.operators import grouping, joins, overlaps, profiling, sampling
from tillworks.operators.tabulation import create_local_table
from tillworks.runtime import SMALL_TABLE_SETTING
from tillworks.streaming import intake
from tillworks.streaming.store import TableStore

pytestmark = pytest.mark.background


def session_with_chunk_size(spark, chunk_size: int):
    session = spark.newSession()
    session.conf.set(grouping.PIECE_SETTING, str(chunk_size))
    return session


def test_hot_key_is_aggregated_before_chunking(spark):
    df = (
        session_with_chunk_size(spark, 50_000)
        .range(300_000, numPartitions=3)
        .selectExpr("IF(id < 900, id, NULL) AS key")
    )
    metrics = Effort()
    counts = metrics.add(
        grouping.aggregate_in_chunks(
            df, ["key"], lambda chunk: chunk.groupBy("key").count()
        )
    )
    assert_rows(counts, [(None, 299_100), *((key, 1) for key in range(900))])
    assert metrics.shuffled_rows < 1000


def test_hot_key_is_salted_by_input_partition(spark):
    df = (
        session_with_chunk_size(spark, 50_000)
        .range(300_000, numPartitions=3)
        .selectExpr("IF(id < 900, id, NULL) AS key")
    )
    counts = grouping.aggregate_in_chunks(
        df, ["key"], lambda chunk, part: chunk.groupBy("key", part).count(), part="part"
    )
    hot_key_counts = [(None, 0, 99_100), (None, 1, 100_000), (None, 2, 100_000)]
    assert_rows(counts, [*hot_key_counts, *((key, None, 1) for key in range(900))])


def test_model_scoring_works_after_chunked_aggregation(spark):
    df = (
        session_with_chunk_size(spark, 2).range(4).selectExpr("double(id % 2) AS label")
    )
    labels = grouping.aggregate_in_chunks(df, ["label"], lambda chunk: chunk.distinct())
    train = labels.withColumn("features", array_to_vector(array("label")))
    scored = LogisticRegression(maxIter=3).fit(train).transform(train)
    assert_rows(scored.select("label", "prediction"), [(0.0, 0.0), (1.0, 1.0)])


@pytest.mark.parametrize("tile_side", [10**6, 60], ids=["one tile", "bands and blocks"])
def test_overlaps_match_brute_force(spark, tile_side):
    rng = random.Random(2)

    def sample_items() -> list[int]:
        return rng.sample(range(25), rng.randrange(5))

    sets = [(int(n > 1), n, rng.randrange(3), sample_items()) for n in range(80)] + [
        (2, 0, 0, list(range(150)))
    ]
    owner_weights = [
        (n % 4, n, {item: rng.randrange(3) for item in sample_items()})
        for n in range(160)
    ]
    sets.append((9, 0, 0, [1]))
    tables = (
        create_local_table(
            spark, sets, "group long, set_id long, priority long, items array<long>"
        ),
        create_local_table(
            spark,
            [
                (group, owner, list(weights), list(weights.values()))
                for group, owner, weights in owner_weights
            ],
            "group long, owner long, items array<long>, weights array<long>",
        ),
    )

    expected_reach = [
        (
            g,
            n,
            sum(
                g == group and bool(weights.keys() & s)
                for group, _, weights in owner_weights
            ),
        )
        for g, n, _, s in sets
    ]
    assert_rows(overlaps.compute_set_reach(*tables, tile_side), expected_reach)
    expected_top_k = []
    for group, owner, weights in owner_weights:
        ranked = sorted(
            (-sum(weights.get(item, 0) for item in s), -p, n)
            for g, n, p, s in sets
            if g == group
        )
        expected_top_k += [
            (group, n, -p, owner, -weight, rank)
            for rank, (weight, p, n) in enumerate(ranked[:2], 1)
        ]
    assert_rows(overlaps.top_k_sets_by_weight(*tables, 2, tile_side), expected_top_k)


def test_select_coupons_avoids_household_coupon_cross_join(spark):
    household_ids = range(200)
    campaign = {
        "campaign_id": 1,
        "campaign_type": "Type A",
        "start_date": date(2024, 1, 1),
    }
    tables = (
        table(
            spark,
            "transaction_lines",
            [line(household, sales=2) for household in household_ids],
        ),
        table(
            spark,
            "campaigns",
            [
                {"campaign_id": 1, "household_id": household}
                for household in household_ids
            ],
        ),
        table(spark, "campaign_descriptions", [campaign]),
        table(
            spark,
            "coupons",
            [{"coupon_upc": n, "product_id": 1, "campaign_id": 1} for n in range(300)],
        ),
    )
    with recorded_plans(Effort) as metrics:
        selected = metrics.add(personalisation.select_coupons(*tables, k=2))
    assert_rows(
        selected,
        [
            (1, household, n, n + 1, 2.0, 200)
            for household in household_ids
            for n in range(2)
        ],
    )
    assert metrics.widest_step <= 1000


@pytest.mark.parametrize("busy_card", [7, None])
def test_select_coupons_scans_lines_twice_despite_household_skew(spark, busy_card):
    session = session_with_chunk_size(spark, 100_000)
    lines = session.range(300_000, numPartitions=3).select(
        when(col("id") < 2, col("id")).otherwise(busy_card).alias("household_id"),
        expr("id % 2 AS product_id"),
        expr("0.01D AS sales_value"),
        expr("TIMESTAMP_NTZ '2023-06-01' AS transaction_timestamp"),
    )
    campaign = {
        "campaign_id": 1,
        "campaign_type": "Type A",
        "start_date": date(2024, 1, 1),
    }
    coupons = [
        {"coupon_upc": upc, "product_id": n, "campaign_id": 1}
        for upc, n in ((10, 0), (20, 0), (20, 1))
    ]
    tables, read_counters = zip(
        with_read_counter(lines),
        with_read_counter(
            table(
                session,
                "campaigns",
                [{"campaign_id": 1, "household_id": n} for n in (1, 7)],
            )
        ),
        with_read_counter(table(session, "campaign_descriptions", [campaign])),
        with_read_counter(table(session, "coupons", coupons * 10_000)),
    )
    spend = 1499.99 if busy_card else 0.0
    expected = [(1, 1, 20, 1, 0.01, 3), (1, 1, 10, 2, 0.0, 2)]
    expected += [(1, 7, 20, 1, 2 * spend, 3), (1, 7, 10, 2, spend, 2)]
    assert_rows(personalisation.select_coupons(*tables), expected)
    assert [counter.value for counter in read_counters] == [
        2 * 300_000,
        2,
        1,
        2 * 30_000,
    ]


@pytest.mark.parametrize("campaign_type", ["Type A", None])
def test_select_coupons_handles_null_keys_duplicates_and_late_purchases(
    spark, campaign_type
):
    before_campaign = before_end(days=1)
    purchases = [
        *[line(1, sales=2, at=before_campaign)] * 2,
        line(1, sales=50),
        line(1, sales=50, transaction_timestamp=None),
        line(1, sales=50, at=before_campaign, product_id=None),
        line(2, sales=50, at=before_campaign, product_id=2),
        line(None, sales=50, at=before_campaign),
    ]
    coupons = [(10, 1), (10, 1), (10, None), (None, 2)]
    campaign = {
        "campaign_id": 1,
        "campaign_type": campaign_type,
        "start_date": END.date(),
    }
    selected = personalisation.select_coupons(
        table(spark, "transaction_lines", purchases),
        table(
            spark,
            "campaigns",
            [{"campaign_id": 1, "household_id": n} for n in (1, 1, 2, None)],
        ),
        table(
            spark,
            "campaign_descriptions",
            [campaign, campaign, campaign | {"start_date": None}],
        ),
        table(
            spark,
            "coupons",
            [
                {"coupon_upc": upc, "product_id": n, "campaign_id": 1}
                for upc, n in coupons
            ],
        ),
    )
    spend = {1: 4.0, 2: 0.0, None: 0.0}
    expected = [
        row
        for n in spend
        for row in ((1, n, 10, 1, spend[n], 2), (1, n, None, 2, 0.0, 0))
    ]
    assert_rows(selected, expected if campaign_type else [])


def make_recommendation_inputs(spark):
    """Build lines (one of 60 products per household), pair rules favouring nearby IDs, and the expected top result."""
    lines = table(
        spark, "transaction_lines", [line(n, product_id=n % 60) for n in range(600)] * 2
    )
    pairs = [
        (a, b, 1 - (b - a) / 100, 1 - (b - a) / 100, 2.0)
        for b in range(60)
        for a in range(b)
    ]
    schema = "product_1 long, product_2 long, confidence_1_to_2 double, confidence_2_to_1 double, lift double"
    expected = [(n, abs(n % 60 - 1), 1, n % 60, 0.99, 2.0) for n in range(600)]
    return lines, create_local_table(spark, pairs, schema), expected


def test_recommendation_candidates_are_not_shuffled(spark):
    lines, pairs, expected = make_recommendation_inputs(
        session_with_chunk_size(spark, 500)
    )
    metrics = Effort()
    assert_rows(
        metrics.add(personalisation.recommend_products(lines, pairs, k=1)), expected
    )
    assert metrics.shuffled_rows <= 1200


def test_recommendations_are_unchanged_when_rules_exceed_broadcast_limit(spark):
    lines, pairs, expected = make_recommendation_inputs(spark)
    assert_rows(
        personalisation.recommend_products(lines, pairs, k=1, most_broadcast=10),
        expected,
    )


def test_attribution_avoids_join_fanout_on_skewed_households_and_coupons(at_scale):
    ids, hot_coupon = range(1, 301), 1000
    purchases = [line(household, product_id=n) for n in ids for household in (0, n)]
    coupons = [
        {"coupon_upc": coupon, "product_id": n, "campaign_id": 1}
        for n in ids
        for coupon in (n, hot_coupon)
    ]
    redemptions = [
        (household, coupon, 1, END.date())
        for n in ids
        for household, coupon in ((0, n), (n, hot_coupon))
    ]
    schema = (
        "household_id long, coupon_upc long, campaign_id long, redemption_date date"
    )
    tables = (
        create_local_table(
            at_scale, [*redemptions, (0, hot_coupon, 1, END.date())], schema
        ),
        table(at_scale, "coupons", coupons),
        table(at_scale, "transaction_lines", purchases),
    )
    with recorded_plans(Effort) as metrics:
        attributed = metrics.add(attribution.attribute_redemptions(*tables))
    expected = [
        (*redemption, 1, "matched", 1, 1.0 if redemption[0] else 0.5)
        for redemption in redemptions
    ]
    assert_rows(
        attributed,
        [*expected, (0, hot_coupon, 1, END.date(), 1, "matched", 300, 150.0)],
    )
    assert metrics.widest_step <= 2000


@pytest.mark.parametrize(
    "words, most", [(1, 20_000), (1000, 400)], ids=["full bitmap", "sparse bitmap"]
)
def test_possible_matches_has_no_false_negatives_across_int_and_long_keys(
    spark, words, most
):
    join_keys = spark.range(-10_000, 10_000, 100).selectExpr("int(id) AS id")
    candidates = [
        key
        for (key,) in joins.possible_matches(
            spark.range(-10_000, 10_000), join_keys, ["id"], words
        ).collect()
    ]
    assert (
        set(candidates) >= set(range(-10_000, 10_000, 100))
        and len(set(candidates)) == len(candidates) <= most
    )


def test_sample_rows_bounds_groups_per_task(spark):
    def make_placements(session):
        return session.range(40_000, numPartitions=2).selectExpr(
            "id % 39000 AS product_id"
        )

    with recorded_plans(Effort) as metrics:
        sample = sampling.sample_rows(
            make_placements(session_with_chunk_size(spark, 2000)), 100
        )
    assert_rows(sample, sampling.sample_rows(make_placements(spark), 100).collect())
    assert metrics.groups_per_task <= 2000


@pytest.mark.parametrize("key", ["basket_id", "coupon_upc"])
def test_profile_tables_bounds_groups_per_task(spark, key):
    session = session_with_chunk_size(spark, 2000)
    session.conf.set(SMALL_TABLE_SETTING, "0")
    df = session.range(41_000, numPartitions=2).selectExpr(
        f"id % 200 AS {key}", "id div 200 % 200 AS product_id"
    )
    metrics = Effort()
    profile = metrics.add(quality.profile_tables({"rows": df}))
    assert_rows(
        profile,
        [
            ("rows", name, "bigint", 41_000, 0, 100.0, 200, None, 1000)
            for name in df.columns
        ],
    )
    assert metrics.groups_per_task <= 2000


@pytest.mark.parametrize("copies", [0, 2, 200_000], ids=["empty", "repeated", "hot"])
@pytest.mark.parametrize("key", ["basket_id", "coupon_upc"])
def test_chunked_profile_counts_duplicates_with_nulls_signed_zeros_and_nans(
    spark, key, copies
):
    session = session_with_chunk_size(spark, max(copies, 1))
    session.conf.set(SMALL_TABLE_SETTING, "0")
    edge_cases = "(1L, 0D), (1L, -0D), (1L, double('NaN')), (1L, double(NULL)), (bigint(NULL), double(NULL))"
    df = session.range(copies).selectExpr(
        f"inline(array({edge_cases})) AS ({key}, sales_value)"
    )
    profile = quality.profile_tables({"rows": df}).drop(
        "table_name", "column_type", "pct_complete"
    )
    has_rows = min(copies, 1)
    duplicates = 5 * copies - 4 * has_rows
    expected = [(key, 5 * copies, copies, 2 * has_rows, None, duplicates)]
    assert_rows(
        profile,
        [
            *expected,
            (
                "sales_value",
                5 * copies,
                2 * copies,
                3 * has_rows,
                2 * copies,
                duplicates,
            ),
        ],
    )


def test_ingestion_bounds_groups_per_task(spark, tmp_path):
    session = session_with_chunk_size(spark, 2000)
    store = TableStore(session, tmp_path)
    products = table(session, "products", [{"product_id": 1}])

    def ingest_baskets(first_id: int, last_id: int) -> None:
        basket_ids = explode(sequence(lit(first_id).cast("bigint"), lit(last_id)))
        lines = table(session, "transaction_lines", [line()] * 2).withColumn(
            "basket_id", basket_ids
        )
        store.apply_once(
            f"from-{first_id}", lambda _: intake.take_in(store, lines, products)
        )

    with recorded_plans(Effort) as metrics:
        ingest_baskets(1, 12_000)
    ingest_baskets(10_001, 15_000)
    assert_rows(
        store.read(intake.DAILY_COUNTS),
        [(END.date(), 34_000, 19_000, 0, 15_000, 15_000.0)],
    )
    assert store.read(intake.ACCEPTED).count() == 15_000
    assert metrics.groups_per_task <= 2000
