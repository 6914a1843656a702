"""Tests that shards are balanced and cut far fewer edges than random assignment."""

import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql.functions import length, lit

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    rows_for,
    with_conflicting_columns,
)
from tests.support import make_df, sort_rows, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.sharding import links_within_groups, shard_documents

LINKS_SCHEMA = "src long, dst long"


def assert_slots_are_contiguous(rows: list) -> None:
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


def test_balanced_shards_colocates_duplicates_and_balances_sizes(spark, tmp_path):
    duplicates = [prose(n, 15) for n in range(40) for _ in range(2 + n % 5)]
    edge_cases = [row for row in EDGE_CASE_ROWS if len(row[1] or "") < 1000]
    rows = edge_cases + rows_for(
        [*duplicates, *(prose(n, 5 + n % 80) for n in range(100, 2100))], 1000
    )
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    results = queries.balanced_shards(spark, str(tmp_path)).collect()

    encoded_docs = [(id_, (text or "").encode()) for id_, text, *_ in rows]
    expected = sort_rows(
        (id_, len(data) + 8, zlib.crc32(data), "bytes", None)
        for id_, data in encoded_docs
    )
    assert sort_rows((*row[:4], row.grown_shard) for row in results) == expected
    assert_slots_are_contiguous(results)
    shard_sizes = Counter()
    shards_by_checksum = defaultdict(set)
    for row in results:
        shard_sizes[row.shard] += row.size
        shards_by_checksum[row.text_crc32].add(row.shard)
    assert sorted(shard_sizes) == list(range(24)) and max(
        shard_sizes.values()
    ) < 1.03 * min(shard_sizes.values())
    assert all(
        len(shards_by_checksum[zlib.crc32(text.encode())]) == 1 for text in duplicates
    )


def test_skewed_group_is_split_deterministically(spark):
    docs_df = with_conflicting_columns(
        spark.range(1200).selectExpr("id AS doc_id", "if(id % 3 = 0, 0, id) AS topic")
    )
    first_df, second_df = (
        shard_documents(
            df, links_within_groups(df, "topic"), 8, size=lit(1), max_passes=1
        )
        for df in (docs_df, docs_df.repartition(3))
    )
    assert collect_sorted_rows(first_df) == collect_sorted_rows(second_df)
    assert collect_sorted_rows(first_df.groupBy("shard").count()) == [
        (shard, 150) for shard in range(8)
    ]
    assert (
        max(
            Counter(
                row.shard for row in first_df.filter("topic = 0").collect()
            ).values()
        )
        > 130
    )


def test_swaps_reduce_edge_cut_when_shards_are_full(spark):
    rng = random.Random(5)
    links = [
        (node, node - node % 20 + rng.randrange(20))
        for node in range(2000)
        for _ in range(3)
    ]
    links_df = make_df(spark, LINKS_SCHEMA, [*links, (None, 1), (1, 5000)])
    results = shard_documents(
        spark.range(2000).toDF("doc_id"), links_df, 4, size=lit(1), max_passes=5
    ).collect()
    shard_by_doc = {row.doc_id: row.shard for row in results}
    assert Counter(shard_by_doc.values()) == dict.fromkeys(range(4), 500)
    # Random assignment would cut nearly 75% of the edges.
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in links
    ) < 0.35 * len(links)


def test_handles_oversized_documents_and_empty_input(spark):
    for rows in (EDGE_CASE_ROWS, []):
        docs_df = documents(spark, rows)
        sharded_df = shard_documents(
            docs_df, make_df(spark, LINKS_SCHEMA, []), 3, size=length("text")
        )
        assert collect_sorted_rows(
            sharded_df.drop("shard", "slot")
        ) == collect_sorted_rows(docs_df.drop("shard", "slot"))
        assert sharded_df.filter("shard BETWEEN 0 AND 2").count() == len(rows)
        assert_slots_are_contiguous(sharded_df.collect())
