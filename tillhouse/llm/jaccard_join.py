"""An exact Jaccard similarity self-join on word shingles that shares work between related sets.

1. Deduplicate identical sets and add each set's prefix to an inverted index (``shingles``).
2. Group the few sets that share a posting list into families around leaders (``set_families``).
3. Generate candidate family pairs from the index, skipping blocks by position (``prefix_index``).
4. Compare the leaders and derive their members' links from the result (``set_families``).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    md5,
    min_by,
    struct,
    unhex,
    xxhash64,
)

from tillhouse.llm.frames import (
    limit_arrow_batch_size,
    stored,
    materialize_and_clean_up,
    materialize_with_row_ids,
    unwrap_rows,
    wrap_rows,
)
from tillhouse.llm.prefix_index import (
    candidate_pairs,
    filter_candidate_sets,
    build_prefix_index,
)
from tillhouse.llm.set_families import Families, form_families, propose_leaders
from tillhouse.llm.shingles import Similarity, set_profiles, with_shingle_sets
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import lookup_join

SHINGLE_WIDTH = 5
JACCARD_THRESHOLD = 0.8
NUM_COUNTERS = 1 << 22


def near_duplicate_groups(
    docs: DataFrame,
    *,
    width: int = SHINGLE_WIDTH,
    threshold: float = JACCARD_THRESHOLD,
    counters: int = NUM_COUNTERS,
    count_links: bool = False,
) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity of at least ``threshold``.

    Each document is represented by its set of ``width``-word shingles, with A-Z lowercased; a shorter
    document yields a single shingle. ``counters`` sets the size of the frequency table that is collected
    and broadcast. A larger table reduces work on a large corpus but never changes the result.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id)
    and ``kept``, which flags one row with that id per group. Texts are never truncated. A text that is
    null or has no words has no links. Duplicate rows are linked to each other. Rows that share only an
    id are separate documents, and null ids sort last. Extra columns are ignored, and empty input
    produces an empty result.

    ``count_links`` adds ``n_links``, the exact number of other rows directly linked to each row. Pairs
    are not materialized, but the cost is quadratic in the number of distinct near duplicates in a group.
    """
    return materialize_and_clean_up(
        lambda: _assign_duplicate_groups(
            docs, width, threshold, counters, count_links
        ).drop("key")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    width: int = SHINGLE_WIDTH,
    threshold: float = JACCARD_THRESHOLD,
    counters: int = NUM_COUNTERS,
) -> DataFrame:
    """Return the original rows that ``near_duplicate_groups`` flags as ``kept``, deduplicated by id and text."""
    kept_keys = materialize_and_clean_up(
        lambda: _assign_duplicate_groups(docs, width, threshold, counters)
        .filter("kept")
        .select("key")
    )
    tiebreaker = xxhash64(col("original").dropFields("text").cast("string"))
    deduplicated = (
        wrap_rows(docs, _row_key())
        .groupBy("key")
        .agg(min_by("original", tiebreaker).alias("original"))
    )
    return unwrap_rows(deduplicated.join(kept_keys, "key", "left_semi"))


def _assign_duplicate_groups(
    docs: DataFrame,
    width: int,
    threshold: float,
    counters: int,
    count_links: bool = False,
) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    similarity = Similarity.of(threshold)
    texts = docs.select(col("doc_id").cast("long"), _row_key(), "text")
    profiles = materialize_with_row_ids(
        set_profiles(texts, width, similarity, counters), "row"
    )

    # Identify each distinct set by the smallest row id with its fingerprint.
    set_ids = (
        profiles.filter("size > 0")
        .groupBy("fingerprint")
        .agg(F.min("row").alias("set"))
    )
    rows = stored(
        lookup_join(profiles.drop("prefix"), set_ids, "fingerprint").drop("fingerprint")
    )
    representatives = rows.filter("set = row").select("set", "key")
    entries = build_prefix_index(profiles.withColumnRenamed("row", "set")).join(
        representatives, "set", "left_semi"
    )
    entries = stored(filter_candidate_sets(entries, similarity))

    # Full shingle sets are larger than the source text, so build them only for candidate documents.
    candidate_keys = propose_leaders(entries).join(representatives, "set")
    candidate_texts = (
        texts.select("key", "text").dropDuplicates(["key"]).join(candidate_keys, "key")
    )
    shingle_sets = stored(with_shingle_sets(candidate_texts.drop("key"), width))

    members = stored(form_families(shingle_sets, similarity))
    candidates = candidate_pairs(
        entries.join(members.select("set", "family"), "set"), similarity
    )
    families = Families(members, shingle_sets, stored(candidates), similarity)
    components = connected_components(stored(families.spanning_links()))
    rows, count_cols = (
        (_with_link_counts(rows, families), ["n_links"]) if count_links else (rows, [])
    )

    set_roots = lookup_join(
        members.select("set", "node"), components, "node"
    ).selectExpr("set", "coalesce(group_id, node) AS root")
    rows = stored(
        lookup_join(rows, set_roots, "set").withColumn(
            "root", coalesce("root", "set", "row")
        )
    )
    sort_key = struct(col("doc_id").isNull(), "doc_id", "key", "row")
    return lookup_join(
        rows, rows.groupBy("root").agg(F.min(sort_key).alias("first")), "root"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "row = first.row AS kept",
        "key",
        *count_cols,
    )


def _with_link_counts(rows: DataFrame, families: Families) -> DataFrame:
    """Add ``n_links``, the number of other rows with an identical or similar shingle set."""
    copies = stored(
        rows.dropna(subset="set").groupBy("set").agg(count("*").alias("copies"))
    )
    counts = copies.join(families.link_counts(copies), "set", "left")
    return lookup_join(
        rows, counts.selectExpr("set", "copies - 1 + nvl(links, 0) AS n_links"), "set"
    ).fillna({"n_links": 0})


def _row_key() -> Column:
    """Return an MD5 hash key of ``doc_id`` and ``text``."""
    hash_input = concat_ws(":", coalesce(col("doc_id").cast("string"), lit("")), "text")
    return unhex(md5(hash_input)).alias("key")
