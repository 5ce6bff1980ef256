"""License detection using the Dice coefficient over word bigrams, implemented with built-in Spark functions only.

A license may be a whole file or one sentence in a long page, so every sentence, every paragraph and the
full text of a document are compared with the templates. Sets of sizes ``a`` and ``b`` can reach a Dice
coefficient ``t`` only if ``t / (2 - t) <= a / b <= (2 - t) / t``; templates outside those bounds are pruned
before any overlap is counted.

A license may also span several paragraphs of a longer text, or be part of a sentence. Sliding windows that
start at a template bigram are therefore scored too, regardless of punctuation. Long licenses have too many
start positions for this, so their templates are instead aligned with the document wherever an anchor bigram occurs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from courtline.functions.columns import let
from courtline.llm.documents import ascii_lower, texts, window_starts, words
from courtline.llm.license_templates import (
    CATEGORIES,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    LicenseTemplate,
)
from courtline.operators.relational import (
    evaluate_once,
    first_per_key,
    create_small_dataframe,
)
from courtline.schemas import DOUBLE, INT, LONG, STRING, make_struct, make_string_struct

_SENTENCE_END_PATTERN = r"[.!?]\s+"
# A line containing only whitespace and comment markers.
_PARAGRAPH_END_PATTERN = r"\n[ \t\r#*/;-]*\n"
# A newline may end a sentence or just wrap it, so the text is split both ways.
_PASSAGE_END_PATTERNS = (
    rf"{_SENTENCE_END_PATTERN}|\n",
    f"{_SENTENCE_END_PATTERN}|{_PARAGRAPH_END_PATTERN}",
    _PARAGRAPH_END_PATTERN,
)
_NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"
_MAX_TEMPLATE_CHARS = 16 << 20
_EPSILON = 1e-9
# Each rule is (keyword, pattern, replacement). The pattern can only match text that contains the keyword.
_NORMALIZATION_RULES = (
    ("terms", r"under\W+the\W+terms\W+(?:and\W+conditions\W+)?of\b", "under"),
    (
        "spdx",
        r"(spdx-license-identifier:\s*[\w.-]+?)(?:-only|-or-later)?\.?(?![\w.-])",
        "$1 endoftag",
    ),
)
# Templates with more distinct bigrams are long. Their anchors (``landmarks``) are evenly spaced bigrams that occur once.
_SHORT_TEMPLATE_BIGRAMS = 400
_NUM_ANCHORS = 16
_ALIGNMENTS_PER_LENGTH = 32
_BIGRAMS_TYPE = ArrayType(LONG)
_TEMPLATE_SCHEMA = make_struct(
    template=INT,
    license=STRING,
    category=STRING,
    length=INT,
    bigrams=_BIGRAMS_TYPE,
    name_bigrams=_BIGRAMS_TYPE,
    landmarks=MapType(LONG, INT),
    probes=_BIGRAMS_TYPE,
    min_probes=DOUBLE,
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each document's ``doc_id``, best ``license`` and its ``dice``, all ``licenses`` and strictest ``category``.

    The best match has the highest product of Dice coefficient and shared bigram count, so a full license text
    outranks a notice. An "all rights reserved" match counts only if the document grants no license.

    Texts are normalized by lowercasing ASCII letters, removing punctuation, replacing "licence" with "license" and
    shortening "under the terms of" to "under". An SPDX tag must match the full identifier.
    Each passage is assigned to its most similar template, provided the score reaches ``threshold``. Ties are broken
    by larger overlap, then alphabetically by identifier. A passage must also contain every bigram
    of the template's ``name``, so a notice for an unknown license is not misclassified as a known one.

    A window is scored as at least the size of its short template, so a license name alone does not score higher
    when isolated from its sentence. Among overlapping windows only the best counts, so a license is not also
    reported as a shorter one that it contains.

    Unmatched documents, including null or empty ones, get an empty ``licenses`` array and nulls elsewhere. Long
    texts are scanned in full. Rows with a null id are dropped, rows are deduplicated by id, other columns are
    ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be in (0, 1]")
    docs, template_table = texts(docs), _build_template_table(
        docs.sparkSession, templates, threshold
    )
    index = template_table.withColumn("bigram", F.explode("bigrams")).select(
        "template",
        "bigram",
        F.size("bigrams").alias("template_size"),
        F.array_contains("name_bigrams", F.col("bigram")).alias("in_name"),
    )
    passages = evaluate_once(
        _extract_passages(docs), bigrams=_hash_distinct_bigrams(F.col("text"))
    ).withColumn("size", F.size("bigrams"))
    postings = passages.select(
        "doc_id", "passage", "size", F.explode("bigrams").alias("bigram")
    )

    total_size = F.col("size") + F.col("template_size")
    within_bounds = (
        2 * F.least("size", "template_size") / total_size >= threshold - _EPSILON
    )
    shared_bigrams = postings.join(F.broadcast(index), "bigram").filter(within_bounds)
    pairs = shared_bigrams.groupBy(
        "doc_id", "passage", "size", "template", "template_size"
    )
    overlaps = pairs.agg(
        F.count("*").alias("count"), F.count_if("in_name").alias("n_in_name")
    )
    scored = overlaps.withColumn("dice", 2 * F.col("count") / total_size).filter(
        F.col("dice") >= threshold - _EPSILON
    )
    has_name = F.col("n_in_name") == F.size("name_bigrams")
    scored = scored.join(
        F.broadcast(
            template_table.select("template", "license", "category", "name_bigrams")
        ),
        "template",
    )

    match = F.struct(
        -F.col("dice"), -F.col("count"), "license", "dice", "count", "category"
    )
    matches = (
        scored.filter(has_name)
        .groupBy("doc_id", "passage")
        .agg(F.min(match).alias("match"))
    )
    windows = _drop_overlapping_windows(
        _find_best_windows(docs, template_table, threshold)
    )
    matches = matches.drop("passage").unionByName(
        windows.select("doc_id", match.alias("match"))
    )
    category = F.col("match.category")
    rank = -F.col("match.count") * F.col("match.dice")
    doc_matches = matches.groupBy(
        "doc_id",
        (F.col("match.license") == ALL_RIGHTS_RESERVED).alias("is_reservation"),
    ).agg(
        F.min(F.struct(rank, "match"))["match"].alias("best"),
        F.sort_array(F.collect_set("match.license")).alias("licenses"),
        F.max(
            F.struct(F.array_position(F.lit(list(CATEGORIES)), category), category)
        ).alias("strictest"),
    )
    licenses = F.coalesce("licenses", F.array()).alias("licenses")
    report = docs.select("doc_id").join(
        first_per_key(doc_matches, ["doc_id"], ["is_reservation"]), "doc_id", "left"
    )
    return report.select(
        "doc_id", "best.license", "best.dice", licenses, "strictest.category"
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], threshold: float
) -> DataFrame:
    """Build a table of numbered templates and their bigrams. Its size is limited because it is broadcast."""
    if sum(len(template.text) for template in templates) > _MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"templates may have at most {_MAX_TEMPLATE_CHARS} characters in all"
        )
    raw_templates = create_small_dataframe(
        spark,
        (template._asdict() for template in templates),
        make_string_struct(*LicenseTemplate._fields),
    )
    hashed = raw_templates.withColumns(
        {
            column: _hash_bigram_sequence(_normalize_text(column))
            for column in ("text", "name")
        }
    )
    records = (
        {"template": template_id, **_build_template_row(row, threshold)}
        for template_id, row in enumerate(hashed.collect())
    )
    return create_small_dataframe(spark, records, _TEMPLATE_SCHEMA)


def _build_template_row(template: Row, threshold: float) -> dict:
    """Build a hashed template's row. Only documents with ``min_probes`` of its ``probes`` are searched for windows."""
    counts, anchors = Counter(template.text), {}
    if len(counts) > _SHORT_TEMPLATE_BIGRAMS:
        singletons = [
            (bigram, pos)
            for pos, bigram in enumerate(template.text)
            if counts[bigram] == 1
        ]
        anchors = dict(singletons[:: max(1, len(singletons) // _NUM_ANCHORS)])
    name_bigrams = [
        bigram for bigram in dict.fromkeys(template.name) if bigram in counts
    ]
    return {
        "license": template.license,
        "category": template.category,
        "length": len(template.text),
        "bigrams": list(counts),
        "name_bigrams": name_bigrams,
        "landmarks": list(anchors.items()),
        "probes": list(dict.fromkeys([*anchors, *name_bigrams] if anchors else counts)),
        "min_probes": len(anchors) / 2 if anchors else threshold * len(counts),
    }


def _normalize_text(column: str) -> Column:
    def apply_rule(
        text: Column, keyword: str, pattern: str, replacement: str
    ) -> Column:
        return let(
            text,
            lambda value: F.when(
                value.contains(keyword), F.regexp_replace(value, pattern, replacement)
            ).otherwise(value),
        )

    text = F.replace(ascii_lower(column), F.lit("licenc"), F.lit("licens"))
    for rule in _NORMALIZATION_RULES:
        text = apply_rule(text, *rule)
    return text


def _extract_passages(docs: DataFrame) -> DataFrame:
    """Return the distinct sentences, paragraphs and full ``text`` of each document, normalized and numbered."""
    passages = F.array_distinct(
        F.concat(
            *(F.split("text", pattern) for pattern in _PASSAGE_END_PATTERNS),
            F.array("text"),
        )
    )
    normalized = docs.withColumn("text", _normalize_text("text"))
    return normalized.select("doc_id", F.posexplode(passages).alias("passage", "text"))


def _find_candidate_templates(
    docs: DataFrame, template_table: DataFrame, threshold: float
) -> DataFrame:
    """Pair each document's bigram ``sequence`` with every template for which it contains the name and enough probes."""
    probe_literals = [
        f"{row.col}L"
        for row in template_table.select(F.explode("probes")).distinct().collect()
    ]
    hits = F.expr(
        f"array_distinct(filter(sequence, bigram -> bigram IN ({', '.join(probe_literals) or 'NULL'})))"
    )
    rows = evaluate_once(
        docs, sequence=_hash_bigram_sequence(_normalize_text("text"))
    ).drop("text")
    rows = evaluate_once(rows, hits=hits).withColumn("bigram", F.explode("hits"))
    index = template_table.select("template", F.explode("probes").alias("bigram"))
    rows = rows.join(F.broadcast(index), "bigram").join(
        F.broadcast(template_table), "template"
    )
    is_first_hit = F.get(F.array_intersect("probes", "hits"), 0) == F.col("bigram")
    return rows.filter(
        _can_match("hits", "probes", F.col("min_probes")) & is_first_hit
    ).drop("hits", "bigram")


def _can_match(column: str, target_column: str, min_overlap: Column) -> Column:
    """Check that an array contains all name bigrams and at least ``min_overlap`` bigrams of ``target_column``."""
    min_overlap -= _EPSILON
    has_name = F.size(F.array_except("name_bigrams", column)) == 0
    return (
        (F.size(column) >= min_overlap)
        & has_name
        & (F.size(F.array_intersect(target_column, column)) >= min_overlap)
    )


def _find_best_windows(
    docs: DataFrame, template_table: DataFrame, threshold: float
) -> DataFrame:
    """Find the best matching window ``[start, end)`` for each template and candidate start position."""
    template_size = F.size("bigrams")
    is_long = F.size("landmarks") > 0
    max_window_size = F.floor(
        template_size * (2 - threshold) / threshold + _EPSILON
    ).cast("int")

    def find_match_positions(column: str) -> Column:
        return F.filter(
            window_starts(F.col(column), 1),
            lambda pos: F.array_contains("bigrams", F.get(column, pos)),
        )

    def build_span(start: Column) -> Column:
        """Return the span that windows from ``start`` can cover. One that repeats its first bigram equals a later one."""
        first_bigram = F.get("sequence", start)

        def extend_if_needed(lookahead: Column) -> Column:
            is_sufficient = F.array_contains(lookahead, first_bigram) | (
                F.size(F.array_distinct(lookahead)) >= max_window_size
            )
            return F.when(is_sufficient, lookahead).otherwise(
                F.slice("sequence", start + 2, F.size("sequence"))
            )

        tail = let(
            F.slice("sequence", start + 2, 2 * max_window_size), extend_if_needed
        )
        length = F.array_position(
            F.concat(tail, F.array(first_bigram)), first_bigram
        ).cast("int")
        return F.struct(
            start.alias("start"),
            F.slice("sequence", start + 1, length).alias("stretch"),
        )

    def score_window(last_pos: Column, n_prior_matches: Column) -> Column:
        count = (n_prior_matches + 1).cast("long")
        dice = (
            2
            * count
            / (
                F.greatest(last_pos + 1, F.when(~is_long, template_size))
                + template_size
            )
        )
        return F.struct(
            (-count * dice).alias("rank"),
            last_pos.alias("last"),
            count.alias("count"),
            dice.alias("dice"),
        )

    def is_match(window: Column) -> Column:
        return (window["dice"] >= threshold - _EPSILON) & (
            window["last"] + 1 >= F.col("name_end")
        )

    candidate_columns = (
        "doc_id",
        "license",
        "category",
        "bigrams",
        "name_bigrams",
        "landmarks",
    )
    rows = _find_candidate_templates(docs, template_table, threshold)
    spans = F.when(is_long, _align_spans_to_anchors()).otherwise(
        F.transform(find_match_positions("sequence"), build_span)
    )
    rows = rows.select(*candidate_columns, F.inline(spans))
    rows = evaluate_once(
        rows, members=F.slice(F.array_distinct("stretch"), 1, max_window_size)
    )
    name_end = F.array_max(
        F.transform("name_bigrams", lambda bigram: F.array_position("members", bigram))
    )
    rows = rows.filter(_can_match("members", "bigrams", threshold * template_size))
    rows = evaluate_once(rows, name_end=F.coalesce(name_end, F.lit(0)))
    end_positions = F.when(
        is_long, _find_shared_positions("members", "bigrams")
    ).otherwise(find_match_positions("members"))
    rows = evaluate_once(
        rows,
        best=F.array_min(F.filter(F.transform(end_positions, score_window), is_match)),
    )
    length = F.array_position("stretch", F.get("members", F.col("best.last")))
    rows = rows.filter(F.col("best").isNotNull()).withColumn(
        "end", F.col("start") + length
    )
    return rows.select(
        "doc_id",
        "start",
        "end",
        "license",
        "category",
        "best.rank",
        "best.count",
        "best.dice",
    )


def _align_spans_to_anchors() -> Column:
    """Return a template-length span aligned to each anchor, keeping only the first in each bucket of nearby starts."""
    starts = F.transform(
        "sequence", lambda bigram, pos: pos - F.try_element_at("landmarks", bigram)
    )
    starts = F.transform(
        F.array_compact(starts), lambda start: F.greatest(start, F.lit(0))
    )

    def get_bucket(start: Column) -> Column:
        return F.floor(start / F.col("length") * _ALIGNMENTS_PER_LENGTH)

    def deduplicate_starts(sorted_starts: Column) -> Column:
        return F.filter(
            sorted_starts,
            lambda start, pos: ~get_bucket(start).eqNullSafe(
                get_bucket(F.get(sorted_starts, pos - 1))
            ),
        )

    def build_span(start: Column) -> Column:
        return F.struct(
            start.alias("start"),
            F.slice("sequence", start + 1, F.col("length")).alias("stretch"),
        )

    return F.transform(let(F.sort_array(starts), deduplicate_starts), build_span)


def _find_shared_positions(column: str, target_column: str) -> Column:
    """Return the sorted positions in ``column`` (distinct values) of values also in ``target_column``, in O(n log n)."""

    def zip_with_index(
        name: str, encode_position: Callable[[Column], Column]
    ) -> Column:
        return F.transform(
            name,
            lambda value, pos: F.struct(
                value.alias("value"), encode_position(pos).alias("place")
            ),
        )

    def find_duplicates(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, pos: entry["value"] == F.get(entries, pos - 1)["value"],
        )

    entries = F.sort_array(
        F.concat(
            zip_with_index(target_column, F.bitwise_not),
            zip_with_index(column, F.positive),
        )
    )
    return F.sort_array(let(entries, find_duplicates)["place"])


def _drop_overlapping_windows(windows: DataFrame) -> DataFrame:
    """Greedily select non-overlapping windows, in order of ``rank`` and then length."""

    def append_if_disjoint(acc: Column, candidate: Column) -> Column:
        overlaps = F.exists(
            acc,
            lambda selected: (selected["start"] < candidate["end"])
            & (candidate["start"] < selected["end"]),
        )
        return F.when(overlaps, acc).otherwise(F.concat(acc, F.array(candidate)))

    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    rows = windows.withColumn(
        "reached",
        F.max("end").over(window_spec.rowsBetween(Window.unboundedPreceding, -1)),
    )
    rows = rows.withColumn(
        "cluster", F.count_if(F.col("start") >= F.col("reached")).over(window_spec)
    )
    length = (F.col("end") - F.col("start")).alias("length")
    window = F.struct(
        "rank", length, "license", "start", "end", "category", "count", "dice"
    )
    clusters = rows.groupBy("doc_id", "cluster").agg(
        F.sort_array(F.collect_list(window)).alias("windows")
    )
    return clusters.select(
        "doc_id",
        F.inline(F.aggregate("windows", F.slice("windows", 1, 1), append_if_disjoint)),
    )


def _hash_distinct_bigrams(text: Column) -> Column:
    """Return 64-bit hashes of the distinct word bigrams in ``text``."""
    return F.array_distinct(_hash_bigram_sequence(text))


def _hash_bigram_sequence(text: Column) -> Column:
    def hash_bigrams(tokens: Column) -> Column:
        return F.transform(
            window_starts(tokens, 2),
            lambda pos: F.xxhash64(F.get(tokens, pos), F.get(tokens, pos + 1)),
        )

    return let(words(text, _NON_WORD_PATTERN), hash_bigrams)
