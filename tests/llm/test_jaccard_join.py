"""Test the Jaccard similarity join, its prefix index and its derived links against all-pairs comparison."""

import random
import re
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, lit, when

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    connected_components,
    documents,
    replace_random_words,
    least,
    prose,
    rows_for,
    split_words,
)
from tests.support import (
    assert_same_table,
    sort_rows,
    collect_sorted_rows,
    run_duckdb_sql,
    with_settings,
)
from tillhouse.crosscheck import build_duckdb_sql
from tillhouse.llm import prefix_index, queries, set_families
from tillhouse.llm.jaccard_join import near_duplicate_groups
from tillhouse.llm.shingles import Similarity, shingle_sets

SIMILARITY_THRESHOLD = Similarity.of(0.8)


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def meets_jaccard_threshold(left: set, right: set, percent: int = 80) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def make_adversarial_texts() -> list[str]:
    """Generate dense and sparse clusters, a chain of edits, shared passages, and pairs around the threshold."""
    texts = [
        replace_random_words(prose(1, 120), seed, 1 + seed % 5) for seed in range(160)
    ]
    texts += [
        replace_random_words(prose(base, 30 + 7 * base), seed, 1 + seed % 3)
        for base in range(2, 25)
        for seed in range(6)
    ]
    texts.append(prose(30, 90))
    for seed in range(60):
        texts.append(replace_random_words(texts[-1], seed, 1 + seed % 2))
    texts += [
        f"{prose(31, 80)} {prose(100 + suffix_length, suffix_length)}"
        for suffix_length in range(60)
    ]
    unique_words = [f"w{n}" for n in range(200)]
    texts += [
        " ".join(unique_words[start:end])
        for start, end in ((0, 54), (0, 44), (100, 154), (100, 143))
    ]
    texts += [
        "a b",
        "A\tB",
        "a b c",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
        *[prose(40, 50)] * 100,
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (3, 90)])
def test_groups_match_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(set_families, "BLOCK_MEMBERS", 16)
    monkeypatch.setattr(prefix_index, "LIST_PART_SIZE", 4)
    rows = (
        rows_for(make_adversarial_texts())
        + EDGE_CASE_ROWS
        + [(None, prose(40, 50), None, None, None)]
    )
    sets = [shingles(text, width) for _, text, *_ in rows]
    pairs = combinations(range(len(rows)), 2)
    components = connected_components(
        len(rows),
        (
            pair
            for pair in pairs
            if meets_jaccard_threshold(sets[pair[0]], sets[pair[1]], percent)
        ),
    )
    component_ids = [
        least(rows[member][0] for member in components[n]) for n in range(len(rows))
    ]

    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        result_df = near_duplicate_groups(
            documents(spark, rows),
            width=width,
            threshold=percent / 100,
            counters=1 << 16,
        )
    assert collect_sorted_rows(result_df.drop("kept")) == sort_rows(
        (row[0], len(sets[n]), component_ids[n]) for n, row in enumerate(rows)
    )
    expected_representatives = sort_rows(
        (component_ids[n], component_ids[n])
        for n, component in components.items()
        if n == min(component)
    )
    assert (
        collect_sorted_rows(result_df.filter("kept").select("doc_id", "component_id"))
        == expected_representatives
    )


def test_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(set_families, "BLOCK_MEMBERS", 16)
    rows = (
        rows_for(make_adversarial_texts())
        + EDGE_CASE_ROWS
        + rows_for([replace_random_words(prose(40, 50), 1, 1), prose(1, 120)] * 3, 5000)
    )
    sets = [shingles(text) for _, text, *_ in rows]
    edges = [
        pair
        for pair in combinations(range(len(rows)), 2)
        if meets_jaccard_threshold(sets[pair[0]], sets[pair[1]])
    ]
    expected = zip(
        (row[0] for row in rows), np.bincount(np.ravel(edges), minlength=len(rows))
    )
    result_df = near_duplicate_groups(
        documents(spark, rows), counters=1 << 16, count_links=True
    )
    assert collect_sorted_rows(result_df.select("doc_id", "n_links")) == sort_rows(
        expected
    )


def test_prunes_most_tiles_for_large_near_duplicate_and_template_groups(
    spark, monkeypatch
):
    """Comparing all pairs of blocks would require about 2,700 tiles."""
    tile_counts = []
    original_open_tiles = set_families._open_tiles

    def open_tiles_spy(*args):
        tile_counts.append(original_open_tiles(*args).count())
        return original_open_tiles(*args)

    def make_text_with_unique_suffix(seed: int, num_words: int):
        return concat(
            lit(prose(seed, 100)),
            *(concat(lit(f" w{i}-"), "doc_id") for i in range(num_words)),
        )

    monkeypatch.setattr(set_families, "BLOCK_MEMBERS", 100)
    monkeypatch.setattr(set_families, "_open_tiles", open_tiles_spy)
    text_col = when(
        col("doc_id") % 2 == 0, make_text_with_unique_suffix(1, 6)
    ).otherwise(make_text_with_unique_suffix(2, 16))
    result_df = near_duplicate_groups(
        spark.range(10_000).toDF("doc_id").withColumn("text", text_col)
    )
    assert result_df.filter("component_id <> if(doc_id % 2 = 0, 0, doc_id)").isEmpty()
    assert sum(tile_counts) < 100


def test_near_duplicates_job_matches_duckdb(spark, larger_sample_dir):
    expected = run_duckdb_sql(larger_sample_dir, build_duckdb_sql("near_duplicates"))
    assert_same_table(queries.near_duplicates(spark, larger_sample_dir), expected)


def test_prefixes_meet_min_overlap_when_all_differences_come_first(spark):
    min_shared_by_size = dict(
        spark.range(1, 700)
        .select("id", SIMILARITY_THRESHOLD.least_shared_tokens(col("id")))
        .collect()
    )
    for sizes in product(min_shared_by_size, repeat=2):
        if (overlap := SIMILARITY_THRESHOLD.least_overlap(sum(sizes))) <= min(sizes):
            prefix_overlap = min(
                overlap,
                *(
                    SIMILARITY_THRESHOLD.prefix_length(size) - (size - overlap)
                    for size in sizes
                ),
            )
            assert prefix_overlap >= min_shared_by_size[max(sizes)]


def test_hashing_preserves_shingle_overlap():
    rng = random.Random(4)
    fragments = ["a", "A", "\0", "é", "abcdefgh", " ", " ", "\n", "\x1f", "\xa0"]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(400)),
    ]
    hash_sets = [
        set(hashes.tolist())
        for hashes in shingle_sets(pa.array(["skipped", *texts])[1:], 2)
    ]
    for (left_hashes, left_shingles), (right_hashes, right_shingles) in product(
        zip(hash_sets, [shingles(text, 2) for text in texts]), repeat=2
    ):
        assert len(left_hashes & right_hashes) == len(left_shingles & right_shingles)


def test_probe_posting_lists_applies_positional_filter():
    rng = random.Random(6)
    entries = sorted(
        (rng.randrange(3), rng.randint(20, 34), rng.randrange(7)) for _ in range(300)
    )
    expected = [
        (probe, candidate)
        for (candidate, (candidate_token, candidate_size, candidate_pos)), (
            probe,
            (probe_token, probe_size, probe_pos),
        ) in combinations(enumerate(entries), 2)
        if candidate_token == probe_token
        and 9 * min(candidate_size - candidate_pos, probe_size - probe_pos)
        >= 4 * (candidate_size + probe_size)
    ]
    assert sorted(
        zip(
            *prefix_index.probe_posting_lists(
                *np.array(entries).T, SIMILARITY_THRESHOLD
            )
        )
    ) == sorted(expected)


def test_links_from_leader_deltas_give_same_components_as_full_sets():
    rng = random.Random(8)
    leaders = (set(range(40)), set(range(3, 44)))
    sets = [
        leaders[n // 30]
        ^ set(rng.sample([*range(9), *range(36, 52)], rng.randint(3, 9)))
        for n in range(60)
    ]
    members = [
        {"node": n, "size": len(tokens), "delta": list(tokens ^ leaders[n // 30])}
        for n, tokens in enumerate(sets)
    ]
    leader_delta = pa.array(list(leaders[0] ^ leaders[1]))
    blocks = (pa.array(members[:30]), pa.array(members[30:]))
    actual = list(
        zip(
            *set_families.derive_links(
                *blocks,
                set_families.compute_similarity_mask(
                    *blocks, leader_delta, SIMILARITY_THRESHOLD
                ),
            )
        )
    )
    expected = [
        (a, b)
        for a, b in product(range(30), range(30, 60))
        if meets_jaccard_threshold(sets[a], sets[b])
    ]
    assert connected_components(60, actual) == connected_components(60, expected)
    assert 0 < len(actual) < min(59, len(expected))


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
