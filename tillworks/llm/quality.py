"""Heuristic quality rules, run as a short-circuit cascade using only built-in Spark functions.

Each rule is profiled on a sample for runtime and rejection rate. The rules then run in descending order of rejections
per second and stop at a document's first rejection, so expensive rules only process documents that pass the cheap ones.
The order affects the cost and which rule is reported, never whether a document is kept. No shuffle is required.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    avg,
    coalesce,
    col,
    concat_ws,
    explode_outer,
    flatten,
    get,
    greatest,
    isnull,
    length,
    lit,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tillworks.llm.columns import (
    WORD_PATTERN,
    let,
    text_or_empty,
    unique_column_name,
    words,
)
from tillworks.runtime import materialize, release

# Minimum rule cost, as a fraction of the time to tokenize the sample. Anything lower is measurement noise.
_MIN_COST = 0.02


def _count_characters(text: Column, character_class: str) -> Column:
    return length(text) - length(regexp_replace(text, f"{character_class}+", ""))


def _count_duplicate_lines(text: Column) -> Column:
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        lines_with_words, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words in repeated trigrams. Candidates are found by hash, then verified by exact string comparison."""

    def pack_hash_and_offset(trigram: Column, start: Column) -> Column:
        return shiftleft(xxhash64(trigram), 32).bitwiseOR(start)

    def format_trigram_with_offset(candidate: Column) -> Column:
        start = candidate.bitwiseAND(0xFFFFFFFF).cast("int")
        return concat_ws(" ", F.slice(tokens, start + 1, 3), start.cast("string"))

    trigrams = arrays_zip(
        *(F.slice(tokens, first, size(tokens) - 2) for first in (1, 2, 3))
    )
    candidates = _filter_shared_prefixes(
        transform(trigrams, pack_hash_and_offset), lambda x: shiftright(x, 32)
    )
    repeats = _filter_shared_prefixes(
        transform(candidates, format_trigram_with_offset),
        lambda x: substring_index(x, " ", 3),
    )
    starts = transform(repeats, lambda x: substring_index(x, " ", -1).cast("int"))
    covered_positions = flatten(
        transform(starts, lambda start: array(start, start + 1, start + 2))
    )
    return when(size(tokens) > 3, size(array_distinct(covered_positions))).otherwise(0)


def _filter_shared_prefixes(
    values: Column, prefix_fn: Callable[[Column], Column]
) -> Column:
    """Return the values that share a prefix with another value. Sorting makes such values adjacent."""

    def filter_adjacent_matches(ordered: Column, prefixes: Column) -> Column:
        return F.filter(
            ordered,
            lambda _, i: prefixes[i].isin(get(prefixes, i - 1), get(prefixes, i + 1)),
        )

    return let(
        sort_array(values),
        lambda ordered: let(
            transform(ordered, prefix_fn), lambda p: filter_adjacent_matches(ordered, p)
        ),
    )


# Measures available to the rules, computed from a text and its word tokens. Lengths are in code points.
MEASURES: Mapping[str, Callable[[Column, Column], Column]] = {
    "length": lambda text, tokens: length(text),
    "n_words": lambda text, tokens: size(tokens),
    "word_chars": lambda text, tokens: length(array_join(tokens, "")),
    "n_symbols": lambda text, tokens: _count_characters(text, "[#*$%&|<>]"),
    "n_capitals": lambda text, tokens: _count_characters(text, r"\p{Lu}"),
    "n_digits": lambda text, tokens: _count_characters(text, "[0-9]"),
    # Lines that contain a word and duplicate an earlier line.
    "n_dup_lines": lambda text, tokens: _count_duplicate_lines(text),
    # Words in a trigram that occurs more than once, including its first occurrence.
    "n_repeat_words": lambda text, tokens: _count_repeated_words(tokens),
}


@dataclass(frozen=True)
class Rule:
    """A named predicate that takes a text's ``MEASURES``, keyed by name, and returns whether to reject it."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 50)
REPETITIVE = Rule("repetitive", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"])
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    Rule("duplicate_lines", lambda m: 100 * m["n_dup_lines"] > 20 * m["n_words"]),
    Rule(
        "word_length",
        lambda m: ~(m["word_chars"] / greatest(m["n_words"], lit(1))).between(2, 15),
    ),
    Rule("shouting", lambda m: 100 * m["n_capitals"] > 30 * m["length"]),
    Rule("digits", lambda m: 100 * m["n_digits"] > 40 * m["length"]),
)


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate (``selectivity``) and runtime in seconds (``cost``), measured on the sample."""

    rule: Rule
    selectivity: float
    cost: float


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_size: int = 2000,
    seed: int = 42,
    text: str = "text",
) -> list[RuleProfile]:
    """Profile each rule independently on about ``sample_size`` documents sampled from the whole table."""
    fraction = min(1.0, sample_size / max(docs.count(), 1))
    sample_df = materialize(
        docs.select(text_or_empty(text).alias("text")).sample(fraction, seed)
    )

    def profile_condition(
        condition: Callable[[Mapping[str, Column]], Column],
    ) -> tuple[float, float]:
        rate_df = sample_df.agg(
            avg(_bind_measures("text", condition).eqNullSafe(True).cast("int"))
        )
        start_time = time.perf_counter()
        return rate_df.collect()[0][0] or 0.0, time.perf_counter() - start_time

    baseline = min(profile_condition(lambda m: m["n_words"] == 0)[1] for _ in range(2))
    results = [(rule, *profile_condition(rule.rejects)) for rule in rules]
    release(sample_df)
    return [
        RuleProfile(rule, rate, max(seconds - baseline, _MIN_COST * baseline))
        for rule, rate, seconds in results
    ]


def order_cascade(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Sort rules by descending rejection rate per unit cost (optimal for independent rules), then by ascending cost."""
    return [
        profile.rule
        for profile in sorted(profiles, key=lambda p: (-p.selectivity / p.cost, p.cost))
    ]


def apply_rules(
    docs: DataFrame,
    cascade: Sequence[Rule],
    report: Sequence[str] = (),
    text: str = "text",
) -> DataFrame:
    """Add ``rejected_by`` (the first rule to reject the text, or null), ``kept`` and the measures named in ``report``.

    Reported measures are computed for every row and reused by the rules; others are computed only when a rule needs them.
    Null text is treated as empty, and rows are evaluated independently. Existing columns with these names are replaced.
    """

    def evaluate_rules(measures: Mapping[str, Column]) -> Column:
        def build_result(reported_values: Column) -> Column:
            reported_measures = {
                name: reported_values[i] for i, name in enumerate(report)
            }
            result = {
                **reported_measures,
                "rejected_by": _first_rejection(
                    cascade, {**measures, **reported_measures}
                ),
            }
            return struct(*(value.alias(name) for name, value in result.items()))

        return let(array(*(measures[name] for name in report)), build_result)

    result_col = unique_column_name(docs, "outcome")
    # Explode a single-element array so the optimizer does not re-evaluate the expression for each field.
    evaluated_df = docs.withColumn(
        result_col, explode_outer(array(_bind_measures(text, evaluate_rules)))
    )
    fields = {name: col(result_col)[name] for name in (*report, "rejected_by")}
    return evaluated_df.withColumns(
        {**fields, "kept": isnull(fields["rejected_by"])}
    ).drop(result_col)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text"
) -> DataFrame:
    """Return the documents that no rule rejects, with their columns unchanged."""
    cascade = order_cascade(profile_rules(docs, rules, text=text))
    return docs.filter(isnull(_bind_measures(text, partial(_first_rejection, cascade))))


def _bind_measures(
    text_col: str, build_expr: Callable[[Mapping[str, Column]], Column]
) -> Column:
    """Build an expression over the measures of a text column, tokenizing the text only once."""
    text = text_or_empty(text_col)

    def with_tokens(tokens: Column) -> Column:
        return build_expr(
            {
                name: measure_fn(text, tokens).cast("bigint")
                for name, measure_fn in MEASURES.items()
            }
        )

    return let(words(text), with_tokens)


def _first_rejection(cascade: Sequence[Rule], measures: Mapping[str, Column]) -> Column:
    """Return the name of the first rejecting rule, or null. ``coalesce`` short-circuits at the first non-null value."""
    return coalesce(
        *(when(rule.rejects(measures), rule.name) for rule in cascade),
        lit(None).cast("string"),
    )
