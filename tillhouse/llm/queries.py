"""Jobs that run the corpus operators on a data directory with production settings.

A data directory contains ``documents``, ``labels`` (doc_id, quality), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding, label), each stored as ``<table>.parquet``.
"""

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    md5,
    sha2,
    transform,
    unhex,
)

from tillhouse.llm.divergence import evaluate_divergence
from tillhouse.llm.embedding_dedup import cluster_embeddings
from tillhouse.llm.frames import stored, word_count
from tillhouse.llm.jaccard_join import near_duplicate_groups
from tillhouse.llm.mixing import cyclic_weights, mix_sources
from tillhouse.llm.packing import tokenize_and_split, pack_pieces
from tillhouse.llm.pseudonyms import pseudonymise
from tillhouse.llm.quality_ranking import (
    extract_features,
    score_quality,
    train_on_labels,
)
from tillhouse.llm.secret_scan import (
    KNOWN_PATTERNS,
    RandomnessModel,
    find_secrets,
    generate_training_samples,
)
from tillhouse.llm.sharding import links_within_groups, shard_documents
from tillhouse.llm.url_templates import ALLOW, BLOCK, filter_urls, looks_like_junk
from tillhouse.sources.inputs import input_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
SOURCE_WEIGHTS = (5, 2, 1)
MIN_COSINE = 0.93
SHARDS = 24
RECORD_HEADER_BYTES = 8

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.tillhouse.pseudonyms.secret"
DEMO_KEY = "a public key for trial runs"


def divergence_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the length, diversity and language checks."""
    return evaluate_divergence(read_corpus(spark, data_dir))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token ids."""
    pieces = token_pieces(read_corpus(spark, data_dir), tokenizer_dir)
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise PII in the documents and count the replacements per document."""
    pseudonymised_df = pseudonymise(
        read_corpus(spark, data_dir), get_pseudonym_key(spark)
    )
    return pseudonymised_df.withColumn(
        "n_pseudonyms", F.size("pseudonyms").cast("long")
    ).drop("pseudonyms")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the content of pages with the same URL template."""
    return filter_urls(
        read_corpus(spark, data_dir, "pages").withColumn(
            "is_junk", looks_like_junk("html")
        ),
        URL_RULES,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    return near_duplicate_groups(read_corpus(spark, data_dir)).drop("kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document to bring every source close to its target size."""
    sizes_df = stored(
        read_corpus(spark, data_dir).select(
            "doc_id", "source", "lang", word_count("text").alias("size")
        )
    )
    mix_df = mix_sources(
        sizes_df, cyclic_weights(sizes_df, SOURCE_WEIGHTS), size=col("size")
    )
    return mix_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and cluster, by cosine similarity within its label."""
    return cluster_embeddings(read_corpus(spark, data_dir, "embeddings"), MIN_COSINE)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts where they fit."""
    content = coalesce("text", lit("")).cast("binary")
    size = (length(content).cast("long") + RECORD_HEADER_BYTES).alias("size")
    checksums = crc32(content).alias("text_crc32"), unhex(md5(content)).alias("digest")
    records = stored(read_corpus(spark, data_dir).select("doc_id", size, *checksums))
    links = links_within_groups(records, "digest")
    return shard_documents(
        records.drop("digest"), links, SHARDS, size=col("size")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a checksum of known-pattern secrets, plus the spans of all findings."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    findings_df = find_secrets(
        docs, RandomnessModel.fit(generate_training_samples(docs))
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return findings_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in KNOWN_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*KNOWN_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels for evaluation."""
    features_df = extract_features(read_corpus(spark, data_dir))
    scored_df = score_quality(
        features_df, train_on_labels(features_df, training_labels(spark, data_dir))
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(input_path(data_dir, table))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_corpus(spark, data_dir, "labels").filter(~_is_held_out())


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize the documents and split them into pieces. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_and_split(docs, tokenizer_file, end_id=END_OF_DOCUMENT)


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the pseudonymisation key from the session config, or warn and fall back to the public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can reverse these pseudonyms",
            stacklevel=2,
        )
    return (key or DEMO_KEY).encode()


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
