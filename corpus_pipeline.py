"""Filter, deduplicate, mix and pack raw documents into training sequences.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve their input columns,
including extra columns with arbitrary names. Any column may contain nulls, texts are never
truncated, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm import mixing
from basketcast.llm.jobs import PACKING_END_ID, PACKING_TOKENIZER, SOURCE_WEIGHTS
from basketcast.llm.packing import pack_documents
from basketcast.llm.quality import drop_low_quality
from basketcast.llm.repeats import remove_repeats
from basketcast.llm.runtime import materialize_with_cleanup
from basketcast.llm.simhash import drop_near_duplicates
from basketcast.llm.tokenizing import resolve_tokenizer_path
from basketcast.sources.tables import read_table

# Approximate minimum byte length of a passage of more than 50 words.
PASSAGE_BYTES = 256
# Consecutive tokens taken from one source, so that a model sees long spans of a single document.
PACKET_TOKENS = 1024


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the input, including null and blank texts.

    Only the text is classified, so duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one document per SimHash cluster, choosing the smallest id.

    Null and blank texts form a single cluster. Null ids sort last, and ties on id are broken
    deterministically.
    """
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage, by id and position, and recompute ``n_chars``.

    Documents whose resulting text is null or empty are dropped. Null ids sort last, ties on id are
    broken by text hash, and duplicate rows all keep the same text.
    """
    deduplicated = remove_repeats(docs, PASSAGE_BYTES, keep_first=True).where(
        F.col("text") != ""
    )
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights. Copies keep their id.

    A null source is its own group, a null text has zero words, and duplicate rows count separately.
    """
    plan = mixing.plan_mixture(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mixing.apply_mixture(docs, plan)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens, duplicates included, into sequences, interleaving packets to match the source mix.

    A null or empty text yields only the end token. Rows with a null id or source are packed normally.
    """
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    pieces = pack_documents(
        docs, tokenizer_path, PACKING_END_ID, packet_tokens=PACKET_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, name, partial(stage, spark, docs, sf_dir)
        )
    return docs
