"""URL filtering with explicit rules and a per-host tree of learned path templates.

Junk tends to cluster in site sections, such as tag pages, search results or one user's spam. The tree
learns those sections from labelled pages, so it can also classify unlabelled or unfetched pages.
All logic uses Spark SQL expressions, and the tree is a DataFrame, so it scales to any number of hosts.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    length,
    lit,
    regexp_extract,
    regexp_like,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    translate,
    when,
)

from tillhouse.llm.frames import stored
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import checkpoint_with_metric

ALLOW, BLOCK = "allow", "block"
# Keywords that indicate gambling, pharmacy or adult spam.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "jackpot",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)

_COUNT_COLUMNS = ("pages", "labelled", "junk")


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for building and scoring the template tree."""

    # A segment with fewer pages under its parent is replaced with a wildcard.
    min_pages: int = 5
    # A branch is split off only if its junk rate is this many standard errors above that of its siblings.
    min_deviation: float = 3.0
    # Pseudo-count used to smooth a branch's junk rate towards its parent's rate.
    prior_pages: float = 4.0
    min_junk_purity: float = 0.7
    # Maximum tree depth. The last level treats all remaining segments as one.
    levels: int = 8


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Classify each ``url``, learning from the boolean ``is_junk`` label, which is null for unlabelled pages.

    ``rules`` maps a host and path prefix, such as ``example.com/de/``, to "allow" or "block". Rules
    also match subdomains. The longest match takes precedence, with ties broken by the longer host.
    If no rule matches, a page is blocked when its template's smoothed junk rate reaches ``min_junk_purity``.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template``
    and ``junk_purity``. URLs that are null or lack ``://`` get an empty host and path and are grouped
    as one host. Long or deep URLs are not truncated. Duplicate rows are preserved and counted
    individually. Null ids stay null, extra columns are ignored, and without labels the tree
    blocks nothing. Empty input produces an empty result.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed = pages.select(
        "page_id",
        translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
        "is_junk",
    )
    parsed = stored(parsed.withColumn("shape", _path_pattern(col("path"))))
    patterns = parsed.groupBy("host", "shape").agg(
        count("*").alias("pages"),
        count("is_junk").alias("labelled"),
        count_if("is_junk").alias("junk"),
    )
    scored = lookup_join(
        parsed, _build_template_tree(patterns, settings), ["host", "shape"]
    ).withColumn("ruling", _match_rule(rules))
    learned_verdict = when(
        col("junk_purity") >= settings.min_junk_purity, BLOCK
    ).otherwise(ALLOW)
    verdict = coalesce("ruling.verdict", learned_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "ruling.rule", verdict, "template", "junk_purity"
    )


def looks_like_junk(html: Column | str, max_symbol_ratio: float = 0.05) -> Column:
    """Return a weak junk label: true for a spam keyword or a high symbol ratio, null if the page has no content."""
    has_spam = regexp_like(
        html, lit(rf"(?i)(?<![a-z])(?:{'|'.join(SPAM_WORDS)})(?![a-z])")
    )
    symbol_count = length(regexp_replace(html, "[^#*$%|!]+", ""))
    return when(
        length(html) > 0, has_spam | (symbol_count > max_symbol_ratio * length(html))
    )


def _path_pattern(path: Column) -> Column:
    """Replace hexadecimal ids and numbers in the path with placeholders."""
    hex_id_regex = (
        r"(?i)(?<![0-9a-z-])(?=[a-f-]*+\d)(?=[\d-]*+[a-f])[0-9a-f-]{12,}+(?![a-z])"
    )
    return regexp_replace(regexp_replace(path, hex_id_regex, "{id}"), r"\d+", "{n}")


def _build_template_tree(patterns: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Compute ``template`` and ``junk_purity`` for each host and path pattern, one tree level per iteration."""
    segments = split("shape", "/", settings.levels + 1)
    global_stats = struct(
        F.max(size(segments)),
        F.sum("junk") / (F.sum("labelled") + settings.prior_pages),
    )
    patterns, (depth, junk_rate) = checkpoint_with_metric(
        patterns, global_stats, stored
    )

    host_estimates = patterns.groupBy("host").agg(
        _smoothed_estimate(
            F.sum("junk"), F.sum("labelled"), lit(junk_rate or 0.0), settings
        )
    )
    assignments = lookup_join(patterns, host_estimates, "host").withColumn(
        "template", lit("")
    )
    for level in range(1, depth or 0):
        assignments = _expand_tree_level(
            stored(assignments.withColumn("segment", get(segments, level))), settings
        )
    return assignments.select("host", "shape", "template", "estimate.junk_purity")


def _expand_tree_level(assignments: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Assign each path pattern with a remaining ``segment`` to a child branch of its current template."""
    parent_key = ["host", "template"]
    totals = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    children = (
        assignments.dropna(subset="segment")
        .groupBy(*parent_key, "segment")
        .agg(*totals)
    )
    parent_totals = children.groupBy(*parent_key).agg(struct(*totals).alias("family"))

    junk = col("junk")
    labelled = col("labelled")
    parent = col("family")
    # One-sided two-proportion z-test of a child against its siblings, rearranged to avoid division.
    deviation = (junk * 1.0 * parent.labelled - parent.junk * 1.0 * labelled) * sqrt(
        parent.labelled
    )
    variance = (
        parent.junk
        * 1.0
        * (parent.labelled - parent.junk)
        * labelled
        * (parent.labelled - labelled)
    )
    keep_segment = (deviation > settings.min_deviation * sqrt(variance)) | (
        col("pages") == parent.pages
    )
    branch = when(
        (col("pages") >= settings.min_pages) & keep_segment, col("segment")
    ).otherwise("*")
    children = lookup_join(children, parent_totals, parent_key).withColumn(
        "branch", branch
    )

    branch_totals = children.groupBy(*parent_key, "branch").agg(
        struct(*totals).alias("merged")
    )
    branch_lookup = lookup_join(
        children.select(*parent_key, "segment", "branch"),
        branch_totals,
        [*parent_key, "branch"],
    )
    branch_counts = col("merged")
    parent_estimate = col("estimate")
    # A branch with all of its parent's labels adds no evidence, and counting them twice would undo the smoothing.
    branch_estimate = _smoothed_estimate(
        branch_counts.junk,
        branch_counts.labelled,
        parent_estimate.junk_purity,
        settings,
    )
    estimate = when(
        branch_counts.labelled < parent_estimate.evidence, branch_estimate
    ).otherwise(parent_estimate)
    updates = {"template": concat_ws("/", "template", "branch"), "estimate": estimate}
    return (
        lookup_join(assignments, branch_lookup, [*parent_key, "segment"])
        .withColumns(updates)
        .drop("segment", "branch", "merged")
    )


def _smoothed_estimate(
    junk_count: Column,
    labelled_count: Column,
    prior: Column,
    settings: TemplateSettings,
) -> Column:
    purity = (junk_count + settings.prior_pages * prior) / (
        labelled_count + settings.prior_pages
    )
    return struct(purity.alias("junk_purity"), labelled_count.alias("evidence")).alias(
        "estimate"
    )


def _match_rule(rules: Mapping[str, str]) -> Column:
    """Return a struct of the longest matching ``rule`` and its ``verdict``, or null if no rule matches."""
    if invalid_verdicts := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(
            f"A rule either allows or blocks, but got {sorted(invalid_verdicts)}"
        )
    rule_exprs = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule), len(rule.partition("/")[0])), reverse=True
    ):
        host, slash, path = rule.partition("/")
        is_match = concat(lit("."), "host").endswith(f".{host.lower()}") & col(
            "path"
        ).startswith(slash + path)
        rule_exprs.append(
            when(
                is_match,
                struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict")),
            )
        )
    return coalesce(
        *rule_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )
