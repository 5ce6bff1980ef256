"""Heuristic quality rules, evaluated once into a ledger of results that multiple policies can reuse.

Scanning the text is the expensive part of filtering. The ledger stores each document's metrics and one
failure bit per rule, so changing a policy or measuring a rule's impact only takes arithmetic on a few columns.
Only built-in Spark functions are used, and computing the metrics requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.columns import let
from courtline.llm.documents import window_starts, words
from courtline.operators.relational import evaluate_once
from courtline.storage.filesystem import join_path


@dataclass(frozen=True)
class Rule:
    """A quality check that fails when the SQL predicate ``fails`` is true for a document's metrics.

    Persisted ledgers depend on ``bit``, so assign a new bit whenever a rule changes.
    """

    bit: int
    name: str
    fails: str


# The thresholds follow the filters of Rae et al., "Scaling Language Models" (2021), with lenient variants.
RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "mostly_repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "many_symbols", "10 * n_symbols > n_words"),
    Rule(3, "mostly_duplicate_lines", "2 * n_dup_lines > n_lines"),
    Rule(4, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule(5, "mostly_without_letters", "2 * n_letter_words < n_words"),
    Rule(6, "many_duplicate_lines", "10 * n_dup_lines > 3 * n_lines"),
    Rule(
        7,
        "unusual_word_length",
        "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    ),
    Rule(8, "many_without_letters", "10 * n_letter_words < 8 * n_words"),
    Rule(9, "too_long", "n_words > 100000"),
)
_RULE_BITMASKS = {rule.name: 1 << rule.bit for rule in RULES}


@dataclass(frozen=True)
class Policy:
    """A named set of rules that a document must all pass to be kept."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self):
        if unknown := set(self.rules) - set(_RULE_BITMASKS):
            raise ValueError(f"unknown rules: {sorted(unknown)}")

    @property
    def mask(self) -> int:
        """The bitmask that selects this policy's rules from ``failure_bits``."""
        return sum(_RULE_BITMASKS[name] for name in set(self.rules))

    def keeps(self) -> Column:
        """Return a predicate that is true for ledger rows that pass this policy."""
        return F.col("failure_bits").bitwiseAND(self.mask) == 0


BASE_POLICY = Policy("v1-base", ("too_short", "mostly_repeated_words"))
STANDARD_POLICY = Policy(
    "v2-standard",
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "mostly_duplicate_lines",
        "odd_word_length",
        "mostly_without_letters",
    ),
)
STRICT_POLICY = Policy(
    "v3-strict",
    (
        *STANDARD_POLICY.rules,
        "many_duplicate_lines",
        "unusual_word_length",
        "many_without_letters",
        "too_long",
    ),
)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_NGRAM_SIZE = 3
_POSITION_BITS = 31


def build_ledger(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the quality metrics and ``failure_bits`` for each input row.

    Rows are evaluated independently, so null and duplicate ids pass through. Null or empty text scores zero on
    every metric and fails ``too_short``. Long texts are processed in full, in ``O(n log n)`` time. A value
    exactly at a threshold passes. Other columns are ignored, and empty input produces an empty result.
    """
    return _evaluate_rules(docs.select("doc_id", "text")).drop("text")


def write_ledger(docs: DataFrame, path: str) -> DataFrame:
    """Write the ledger for ``docs`` to a new Parquet directory and read it back."""
    ledger = build_ledger(docs)
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def write_quality_report(docs: DataFrame, output_dir: str) -> DataFrame:
    """Write the ledger and the :func:`ablations` of its stored bits under ``output_dir``. Return the ledger."""
    ledger = write_ledger(docs, join_path(output_dir, "ledger"))
    ablations(ledger).write.parquet(join_path(output_dir, "ablations"))
    return ledger


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the policy's pass/fail flag (``kept``) and version (``policy``) to the ledger."""
    return ledger.withColumns({"kept": policy.keeps(), "policy": F.lit(policy.version)})


def filter_by_quality(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return the rows that pass the policy with their columns unchanged, using one scan and no shuffle."""
    return (
        _evaluate_rules(docs.select("text", F.struct("*").alias("row")))
        .filter(policy.keeps())
        .select("row.*")
    )


def ablations(ledger: DataFrame, policies: Sequence[Policy] = POLICIES) -> DataFrame:
    """Compute ablation statistics per policy and rule from the failure bits. An empty ledger yields no rows.

    ``n_failed`` counts the documents that fail the rule. ``n_regained`` counts those that fail no other rule in
    the policy and would be added to ``n_kept`` if the rule were removed; ``words_regained`` is their word count.
    ``co_failing_bits`` is the bitmask of the policy's other rules that fail with it on at least one document.
    """
    failure_counts = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("n"), F.sum("n_words").alias("n_words")
    )
    policy_rules = [
        (policy.version, policy.mask, rule, _RULE_BITMASKS[rule])
        for policy in policies
        for rule in policy.rules
    ]
    exploded_rules = F.inline(
        F.array(*(F.struct(*map(F.lit, policy_rule)) for policy_rule in policy_rules))
    )
    failures = F.col("failure_bits").bitwiseAND(F.col("mask"))
    fails_rule = failures.bitwiseAND(F.col("bit")) != 0
    is_only_failure = failures == F.col("bit")

    def sum_if(condition: Column, column: str) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    grouped = failure_counts.select(
        "*", exploded_rules.alias("policy", "mask", "rule", "bit")
    ).groupBy("policy", "rule")
    return grouped.agg(
        sum_if(failures == 0, "n").alias("n_kept"),
        sum_if(fails_rule, "n").alias("n_failed"),
        sum_if(is_only_failure, "n").alias("n_regained"),
        sum_if(is_only_failure, "n_words").alias("words_regained"),
        F.bit_or(
            F.when(fails_rule, failures.bitwiseXOR(F.col("bit"))).otherwise(0)
        ).alias("co_failing_bits"),
    )


def _evaluate_rules(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    tokens = F.col("tokens")
    lines = F.col("lines")
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    metrics = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.array_join(tokens, "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(tokens),
        "n_lines": F.size(lines),
        "n_letter_words": F.regexp_count(text, F.lit(r"\p{L}[^\x20\x09-\x0D]*")),
    }
    tokenized = evaluate_once(docs, tokens=words(text), lines=non_blank_lines)
    with_metrics = evaluate_once(
        tokenized, **{name: value.cast("long") for name, value in metrics.items()}
    )
    failure_bits = sum(
        F.shiftleft(F.expr(rule.fails).cast("long"), rule.bit) for rule in RULES
    )
    return with_metrics.drop("tokens", "lines").withColumn("failure_bits", failure_bits)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by trigrams that occur more than once in the text.

    Sorting makes duplicate trigrams adjacent. Integers are much cheaper to sort than strings, so trigrams
    are first sorted by hash, and only the candidates with a duplicate hash are then sorted by text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(tokens, start + k) for k in range(_NGRAM_SIZE)]

    def find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
        def matches_at(ordered: Column, item: Column, index: Column) -> Column:
            return key(item) == key(F.get(ordered, index))

        return let(
            F.sort_array(items),
            lambda ordered: F.filter(
                ordered,
                lambda x, i: matches_at(ordered, x, i - 1)
                | matches_at(ordered, x, i + 1),
            ),
        )

    ngram_starts = window_starts(tokens, _NGRAM_SIZE)
    hashed = F.transform(
        ngram_starts,
        lambda pos: F.shiftleft(F.xxhash64(*get_ngram(pos)), _POSITION_BITS) + pos,
    )
    candidates = find_duplicates(
        hashed, lambda item: F.shiftright(item, _POSITION_BITS)
    )
    starts = F.transform(
        candidates, lambda item: item.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
    )
    ngrams = F.transform(
        starts,
        lambda pos: F.struct(
            F.concat_ws(" ", *get_ngram(pos)).alias("words"), pos.alias("start")
        ),
    )
    duplicates = find_duplicates(ngrams, lambda item: item["words"])
    positions = F.flatten(
        F.transform(
            duplicates,
            lambda item: F.sequence(item["start"], item["start"] + _NGRAM_SIZE - 1),
        )
    )
    return F.size(F.array_distinct(positions))
