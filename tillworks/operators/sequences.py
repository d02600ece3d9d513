"""Sequential pattern mining with exact support counts."""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    explode,
    expr,
    lit,
    struct,
    try_divide,
)

from tillworks.operators.itemsets import min_support_count
from tillworks.operators.tabulation import create_local_table, union_by_name
from tillworks.runtime import materialize, spread


def frequent_sequences(
    events: DataFrame,
    min_support: float,
    max_length: int = 3,
    max_candidates: int = 5_000_000,
) -> DataFrame:
    """Return the sequences of up to ``max_length`` items supported by at least ``min_support`` of the owners.

    ``events`` has ``owner``, ``item`` and an integer ``day``. An owner supports a sequence if it has those items on
    strictly increasing days; items may repeat. The result has ``items``, ``owners`` and ``support``.

    Each owner's history is first deduplicated to the distinct days per item, so its size is bounded by items * days
    regardless of the event count. Each pass then extends the frequent sequences by one item. If a pass exceeds
    ``max_candidates``, the whole job falls back to MLlib's PrefixSpan.
    """
    histories = materialize(
        events.groupBy("owner", "item")
        .agg(collect_set("day").alias("days"))
        .transform(spread, "owner")
        .groupBy("owner")
        .agg(collect_list(struct("item", "days")).alias("history"))
        .selectExpr("history.item AS items", "history.days AS days")
    )
    num_owners = histories.count()
    min_count = min_support_count(min_support, num_owners)
    item_counts = (
        histories.select(explode("items").alias("item")).groupBy("item").count()
    )
    level = item_counts.filter(f"count >= {min_count}").selectExpr(
        "array(item) AS items", "count AS owners"
    )
    levels, vocabulary = [], []
    for _ in range(max_length - 1):
        max_prefixes = (
            max_candidates // len(vocabulary)
            if vocabulary
            else int(max_candidates**0.5)
        )
        frequent = level.limit(max_prefixes + 1).collect()
        if len(frequent) > max_prefixes:
            levels = []
            level = _run_prefix_span(events, (min_count - 0.5) / num_owners, max_length)
            break
        if not frequent:
            level = level.limit(0)
            break
        levels.append(create_local_table(events.sparkSession, frequent, level.schema))
        vocabulary = vocabulary or [row["items"][0] for row in frequent]
        extension_counts = _count_extensions(
            histories, vocabulary, [row["items"] for row in frequent]
        )
        level = extension_counts.filter(f"owners >= {min_count}")
    return union_by_name(*levels, level).withColumn(
        "support", try_divide("owners", lit(num_owners))
    )


def _count_extensions(
    histories: DataFrame, vocabulary: Sequence, prefixes: Sequence[Sequence]
) -> DataFrame:
    """Count the owners that support each prefix extended by each vocabulary item.

    Greedily matching the next occurrence of each item gives the earliest day on which an owner completes a prefix. The
    owner supports the extension if and only if the appended item occurs after that day.
    """
    item_to_code = {item: code for code, item in enumerate(vocabulary)}
    prefix_codes = np.array(
        [[item_to_code[item] for item in prefix] for prefix in prefixes], np.int32
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(prefix_codes), len(vocabulary)), np.int64)
        vocab_array = None
        for batch in batches:
            items = batch.column("items")
            day_lists = batch.column("days").flatten()
            vocab_array = pa.array(vocabulary, items.type.value_type)
            item_idx = pc.list_parent_indices(day_lists).to_numpy()
            codes = (
                pc.index_in(items.flatten(), vocab_array)
                .fill_null(-1)
                .to_numpy()[item_idx]
            )
            days = day_lists.flatten().to_numpy().astype(np.int64)

            # Offset each owner's days into a disjoint range, so one sorted timeline per item covers the whole batch.
            sentinel_day = days.max() - days.min() + 2
            owner_offsets = np.arange(batch.num_rows) * (sentinel_day + 1)
            positions = (
                owner_offsets[pc.list_parent_indices(items).to_numpy()[item_idx]]
                + days
                - days.min()
                + 1
            )
            bounds = [-1, owner_offsets[-1] + sentinel_day + 1]
            timelines = [
                np.sort(np.append(positions[codes == item], bounds))
                for item in range(len(vocab_array))
            ]
            last_days = np.array(
                [
                    timeline[
                        np.searchsorted(timeline, owner_offsets + sentinel_day) - 1
                    ]
                    - owner_offsets
                    for timeline in timelines
                ]
            )
            last_days = last_days.clip(0).astype(np.int32)

            def find_next_day(after: np.ndarray, item: int) -> np.ndarray:
                timeline = timelines[item]
                return np.minimum(
                    timeline[np.searchsorted(timeline, owner_offsets + after, "right")]
                    - owner_offsets,
                    sentinel_day,
                )

            first_days = [find_next_day(0, item) for item in range(len(vocab_array))]
            for i, (first, *rest) in enumerate(prefix_codes):
                prefix_end_days = reduce(find_next_day, rest, first_days[first]).astype(
                    np.int32
                )
                counts[i] += np.bitwise_count(
                    np.packbits(last_days > prefix_end_days, axis=1)
                ).sum(axis=1, dtype=np.int64)
        prefix_idx, extension_codes = np.nonzero(counts)
        if len(prefix_idx):
            sequence_codes = np.column_stack(
                [prefix_codes[prefix_idx], extension_codes]
            )
            sequences = pa.ListArray.from_arrays(
                np.arange(len(sequence_codes) + 1) * sequence_codes.shape[1],
                vocab_array.take(sequence_codes.ravel()),
            )
            yield pa.record_batch(
                {"items": sequences, "owners": counts[prefix_idx, extension_codes]}
            )

    schema = f"items {histories.schema['items'].dataType.simpleString()}, owners bigint"
    return (
        histories.mapInArrow(count_partition, schema)
        .groupBy("items")
        .agg(F.sum("owners").alias("owners"))
    )


def _run_prefix_span(
    events: DataFrame, min_support: float, max_length: int
) -> DataFrame:
    sequences = (
        events.groupBy("owner", "day")
        .agg(collect_set("item").alias("items"))
        .groupBy("owner")
        .agg(expr("sort_array(collect_list(struct(day, items))).items AS sequence"))
    )
    return (
        PrefixSpan(minSupport=min_support, maxPatternLength=max_length)
        .findFrequentSequentialPatterns(materialize(sequences))
        .filter("forall(sequence, same_day -> size(same_day) = 1)")
        .selectExpr("flatten(sequence) AS items", "freq AS owners")
    )
