"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except
the last preserve their input columns, regardless of column names. Empty input produces empty output.
Texts are processed in full and never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.frames import stored
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.mixing import cyclic_weights, build_mixed_corpus
from tillhouse.llm.packing import pack_pieces
from tillhouse.llm.pseudonyms import pseudonymise
from tillhouse.llm.quality_ranking import (
    extract_features,
    filter_by_quality,
    train_on_labels,
)
from tillhouse.llm.queries import (
    SOURCE_WEIGHTS,
    get_pseudonym_key,
    read_corpus,
    token_pieces,
    training_labels,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a ranking model trained on the labels in ``sf_dir``.

    Scores depend only on the text (null is treated as empty), so duplicate rows are kept or dropped together.
    If there are no usable labels, all documents are kept.
    """
    return filter_by_quality(
        docs, train_on_labels(extract_features(docs), training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, ordering null ids last.

    Duplicate rows are reduced to one. Texts that are null or have no words never match another document.
    """
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. All rows are kept, and null or empty texts are unchanged."""
    return pseudonymise(docs, get_pseudonym_key(spark), spans=None)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus to match the source weights, emitting zero to three copies of each document.

    Copies keep the original id. A null source is treated as a separate source, texts with no words are dropped,
    and duplicate rows get the same number of copies.
    """
    return build_mixed_corpus(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning the ``ids``, ``sequence_id`` and ``offset`` of each piece.

    All rows are packed, including duplicates and null ids. A null or empty text yields only the end-of-text token.
    """
    return pack_pieces(token_pieces(docs))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
