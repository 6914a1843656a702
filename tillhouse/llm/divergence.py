"""Quality filters that compare a document's histograms with per-language reference distributions.

Natural prose has a stable distribution of character classes and short, common words. Menus, tables,
all-caps and symbol-heavy text don't, and have a large Jensen-Shannon distance from every language.
The filters use only Spark SQL expressions and never shuffle document text.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exists,
    explode,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    map_from_arrays,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    rint,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.frames import WORD_PATTERN, stored, split_words
from tillhouse.operators.rows import top_n_per_key

# Caseless letters count as lowercase. The two classes not listed here are whitespace and "other".
LOWER_CASE_CHARS = r"a-z\p{Ll}\p{Lo}\p{M}"
RARE_CHAR_CLASSES = {
    "upper_case": r"[\p{Lu}\p{Lt}]",
    "digits": r"\p{N}",
    "stops": "[.,;:]",
    "exclamations": "[!?]",
    "symbols": "[#*$%&|<>]",
}
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

Vocabulary = Mapping[str | None, list[str]]

_REFERENCE_SCHEMA = "struct<lang: string, class_shares: array<double>, words: array<string>, word_shares: array<double>>"


@dataclass(frozen=True)
class LanguageReference:
    """A language's character class and common word distributions. The last word share covers all other words."""

    lang: str | None
    class_shares: list[float]
    words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class DivergenceRules:
    """Quality filter thresholds. Distances range from 0 to 1, and their thresholds are relaxed for short texts."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.18
    max_word_distance: float = 0.22
    # Below these sample sizes, a histogram is too noisy to reject a text.
    min_chars_for_classes: int = 300
    min_words_for_words: int = 80
    # A language's vocabulary is its most frequent words, limited to this count and word length.
    common_words: int = 20
    max_common_length: int = 5
    # References are fitted for the largest languages that have enough distinct texts passing the base rules.
    max_languages: int = 200
    min_reference_texts: int = 5


def evaluate_divergence(
    docs: DataFrame,
    rules: DivergenceRules = DivergenceRules(),
    references: Sequence[LanguageReference] | None = None,
) -> DataFrame:
    """Evaluate each ``text`` on the base rules and on its distance from the nearest language reference.

    If ``references`` is omitted, they are fitted on all of ``docs`` by ``lang``. Returns one row per input row:
    ``doc_id``; the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words in a repeated three-word shingle);
    ``base_failed`` (too short or too repetitive); ``kept``; and ``nearest_lang`` with its
    ``class_distance`` and ``word_distance``.

    Texts are never truncated. Null or empty text has zero counts and null distances, and fails.
    A null ``lang`` is treated as its own language. Only the base rules apply if a text's language has
    no reference. Ties for the nearest language go to the first by name. Duplicate rows are preserved in
    the output but count once in the reference distributions. Null IDs stay null, extra columns are
    ignored, and empty input gives an empty result.
    """
    vocabulary = (
        _build_vocabulary(docs, rules)
        if references is None
        else {ref.lang: ref.words for ref in references}
    )
    profiles = stored(_build_profiles(docs, vocabulary, rules))
    if references is None:
        references = _aggregate_references(profiles, vocabulary, rules)

    ref_array = from_json(
        lit(json.dumps([asdict(ref) for ref in references])),
        f"array<{_REFERENCE_SCHEMA}>",
    )
    nearest = when(
        col("n_words") > 0,
        array_min(transform(ref_array, lambda ref: _compare_to_reference(ref, rules))),
    )
    has_reference = exists(ref_array, lambda ref: ref.lang.eqNullSafe(col("lang")))
    scored = profiles.withColumns({"nearest": nearest, "has_reference": has_reference})
    return scored.selectExpr(
        "doc_id",
        *STATISTIC_COLUMNS,
        "base_failed",
        "NOT base_failed AND (has_reference AND nearest.excess > 0) IS NOT TRUE AS kept",
        "nearest.lang AS nearest_lang",
        "nearest.class_distance",
        "nearest.word_distance",
    )


def fit_references(
    docs: DataFrame, rules: DivergenceRules = DivergenceRules()
) -> list[LanguageReference]:
    """Fit language references on a trusted corpus, for use with ``evaluate_divergence`` on another corpus."""
    vocabulary = _build_vocabulary(docs, rules)
    return _aggregate_references(
        stored(_build_profiles(docs, vocabulary, rules)), vocabulary, rules
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance between two probability arrays: 0 if identical, 1 if their supports are disjoint."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(left, right, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2)
    return sqrt(greatest(_array_sum(terms), lit(0.0)))


def _compare_to_reference(reference: Column, rules: DivergenceRules) -> Column:
    """Return a struct of a profile's class and word distances to a reference, with the largest excess over a threshold first."""
    n_words = col("n_words")
    n_chars = col("n_chars")
    vocab_counts = transform(
        reference.words,
        lambda word: coalesce(try_element_at("word_counts", word), lit(0)),
    )
    word_counts = concat(vocab_counts, array(n_words - _array_sum(vocab_counts)))
    class_distance = jensen_shannon_distance(
        transform("class_counts", lambda n: n / n_chars), reference.class_shares
    )
    word_distance = jensen_shannon_distance(
        transform(word_counts, lambda n: n / n_words), reference.word_shares
    )

    def compute_excess(
        distance: Column,
        threshold: float,
        shares: Column,
        sample_size: Column,
        min_sample_size: int,
    ) -> Column:
        # Sampling noise alone gives a squared distance of about (bins - 1) / (8 n ln 2); allow three times that.
        noise = 3 * (size(shares) - 1) / (8 * math.log(2) * sample_size)
        return when(
            sample_size >= min_sample_size, distance - sqrt(threshold**2 + noise)
        )

    def build_result(distances: Column) -> Column:
        max_excess = greatest(
            compute_excess(
                distances[0],
                rules.max_class_distance,
                reference.class_shares,
                n_chars,
                rules.min_chars_for_classes,
            ),
            compute_excess(
                distances[1],
                rules.max_word_distance,
                reference.word_shares,
                n_words,
                rules.min_words_for_words,
            ),
            lit(0.0),
        )
        distance_fields = distances[0].alias("class_distance"), distances[1].alias(
            "word_distance"
        )
        return struct(
            max_excess.alias("excess"),
            distances[0] + distances[1],
            reference.lang.alias("lang"),
            *distance_fields,
        )

    # Bind the distances to a lambda variable so that Spark evaluates them only once.
    return transform(array(array(class_distance, word_distance)), build_result)[0]


def _build_vocabulary(docs: DataFrame, rules: DivergenceRules) -> Vocabulary:
    short_word_pattern = (
        rf"(?<!\S)[{LOWER_CASE_CHARS}]{{1,{rules.max_common_length}}}+(?!\S)"
    )
    words = docs.select(
        "lang",
        explode(regexp_extract_all("text", lit(short_word_pattern), 0)).alias("word"),
    )
    counts = words.groupBy("lang", "word").count()
    top_words = top_n_per_key(
        counts, ["lang"], [desc("count"), "word"], rules.common_words, "rank"
    )
    languages = top_words.groupBy("lang").agg(
        sort_array(collect_list("word")), F.sum("count").alias("total")
    )
    return dict(
        languages.orderBy(desc("total"), "lang")
        .limit(rules.max_languages)
        .drop("total")
        .collect()
    )


def _build_profiles(
    docs: DataFrame, vocabulary: Vocabulary, rules: DivergenceRules
) -> DataFrame:
    """Compute each document's statistics and histograms. Each step is a separate projection to avoid re-evaluation."""
    common_words = sorted({word for words in vocabulary.values() for word in words})
    text = coalesce("text", lit(""))
    tokenized = docs.select(
        "doc_id",
        "lang",
        length(text).alias("n_chars"),
        split_words(text).alias("words"),
        # Strip explicitly listed letters first: they match by table lookup, leaving little for the slower Unicode classes.
        regexp_replace(
            regexp_replace(text, f"[ {ascii_lowercase}]+", ""),
            rf"[{LOWER_CASE_CHARS}\s]",
            "",
        ).alias("rarer"),
        split(text, "\n").alias("lines"),
    )
    features_df = tokenized.withColumns(
        {
            "word_chars": length(array_join("words", "")),
            "rarer_counts": array(
                *(
                    regexp_count("rarer", lit(pattern))
                    for pattern in RARE_CHAR_CLASSES.values()
                )
            ),
            "lines": F.filter("lines", lambda line: line.rlike(WORD_PATTERN)),
            "hits": sort_array(F.filter("words", lambda word: word.isin(common_words))),
            "hashes": transform("words", lambda word: xxhash64(word)),
        }
    ).transform(_with_sorted_shingles)

    matches = col("hits")
    rare_counts = col("rarer_counts")
    run_ends = F.filter(
        _indices(size(matches)), lambda i: ~matches[i].eqNullSafe(get(matches, i + 1))
    )
    run_lengths = transform(
        "run_ends", lambda end, i: end - coalesce(get("run_ends", i - 1), lit(-1))
    )
    n_spaces = col("n_chars") - col("word_chars")
    n_lowercase = col("word_chars") - length("rarer")
    n_other = length("rarer") - _array_sum(rare_counts).cast("int")
    statistics = (
        size("words"),
        col("word_chars"),
        rare_counts[list(RARE_CHAR_CLASSES).index("symbols")],
        size("lines") - size(array_distinct("lines")),
        _count_repeated_words(col("windows")),
    )
    profiles = features_df.withColumn("run_ends", run_ends).select(
        "doc_id",
        "lang",
        "n_chars",
        *(
            value.cast("long").alias(name)
            for name, value in zip(STATISTIC_COLUMNS, statistics, strict=True)
        ),
        concat(array(n_spaces, n_lowercase), rare_counts, array(n_other)).alias(
            "class_counts"
        ),
        map_from_arrays(
            transform("run_ends", lambda end: matches[end]), run_lengths
        ).alias("word_counts"),
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return profiles.withColumn(
        "base_failed", (col("n_words") < rules.min_words) | too_repetitive
    )


def _with_sorted_shingles(rows: DataFrame) -> DataFrame:
    """Add ``windows``, the sorted (hash, start index) pairs of all three-word shingles, from the word ``hashes``."""
    n_shingles = greatest(size("hashes") - 2, lit(0))
    first, second, third = (F.slice("hashes", start, n_shingles) for start in (1, 2, 3))

    def combine_hashes(left: Column, right: Column) -> Column:
        return zip_with(left, right, lambda x, y: xxhash64(x).bitwiseXOR(y))

    hashed = rows.withColumns(
        {
            "window": combine_hashes(combine_hashes(first, second), third),
            "start": _indices(n_shingles),
        }
    )
    return hashed.withColumn("windows", sort_array(arrays_zip("window", "start")))


def _count_repeated_words(shingles: Column) -> Column:
    """Count the words covered by duplicate shingles. The input must be sorted by hash, so that duplicates are adjacent."""

    def get_word_positions(i: Column) -> Column:
        return array(
            *(shingles[i + j]["start"] + offset for j in (0, 1) for offset in range(3))
        )

    duplicate_indices = F.filter(
        _indices(size(shingles) - 1),
        lambda i: shingles[i]["window"] == shingles[i + 1]["window"],
    )
    return size(
        array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
    )


def _aggregate_references(
    profiles: DataFrame, vocabulary: Vocabulary, rules: DivergenceRules
) -> list[LanguageReference]:
    """Aggregate distinct, passing profiles into per-language references. The vocabulary bounds the data sent to the driver.

    Character classes use the median, which is robust to outliers. Most words are too sparse for that, so words use the mean.
    """
    non_null_langs = [lang for lang in vocabulary if lang is not None]
    has_vocabulary = col("lang").isin(non_null_langs) | (
        col("lang").isNull() & (None in vocabulary)
    )
    valid_profiles = profiles.filter(
        has_vocabulary & ~col("base_failed") & (col("n_words") > 0)
    )
    histograms = valid_profiles.selectExpr(
        "lang", "n_chars", "n_words", "class_counts", "map_entries(word_counts) AS hits"
    )
    deduplicated = stored(histograms.distinct())

    # Round to per mille so that each median aggregate tracks at most 1,001 distinct values.
    per_mille = (
        rint(1000 * (col("class_counts")[i] / col("n_chars")))
        for i in range(len(RARE_CHAR_CLASSES) + 3)
    )
    lang_stats = (
        deduplicated.groupBy("lang")
        .agg(F.count("*"), array(*map(F.median, per_mille)))
        .collect()
    )
    by_word = deduplicated.select("lang", "n_words", inline("hits")).groupBy(
        "lang", "key"
    )
    share_sums = {
        (lang, word): total
        for lang, word, total in by_word.agg(expr("sum(value / n_words)")).collect()
    }

    references = []
    for lang, n_docs, medians in lang_stats:
        if n_docs >= rules.min_reference_texts:
            class_shares = [median / max(sum(medians), 1) for median in medians]
            shares = [
                round(share_sums.get((lang, word), 0) / n_docs, 9)
                for word in vocabulary[lang]
            ]
            references.append(
                LanguageReference(
                    lang,
                    class_shares,
                    vocabulary[lang],
                    [*shares, max(0.0, 1 - sum(shares))],
                )
            )
    return references


def _indices(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
