"""Jobs that run the corpus operators on the tables in a directory, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm import (
    licenses,
    mixing,
    packing,
    periodic_runs,
    repeats,
    secret_scans,
    simhash,
    token_shards,
    warc,
)
from basketcast.llm.embedding_dedup import find_embedding_duplicates
from basketcast.llm.graph_search import index_and_search
from basketcast.llm.quality import MIN_SCORE, QualityModel
from basketcast.llm.runtime import materialize, utf8_bytes
from basketcast.llm.tokenizing import resolve_tokenizer_path
from basketcast.llm.vector_codes import Codebooks, with_label_error
from basketcast.sources.tables import read_table
from basketcast.sources.workspace import output_folder

PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 1
SHARD_TOKENIZER = "word_bpe_49k.json"
SHARD_END_ID = 2
SOURCE_WEIGHTS = (1, 2, 3)
QUERY_ID_STEP = 100


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each segment with its checksum."""
    documents = read_table(spark, tables_dir, "documents")
    segments = packing.pack_documents(
        documents, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mixture the size of the corpus."""
    documents = read_table(spark, tables_dir, "documents")
    weights = mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    return mixing.plan_mixture(documents, weights).drop("key")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove all repeated passages and return each document's removal stats and remaining text."""
    spans_df = repeats.with_repeated_spans(read_table(spark, tables_dir, "documents"))
    deduped_df = spans_df.select(
        "doc_id",
        F.length(utf8_bytes("text")).cast("long").alias("n_bytes"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        repeats.bytes_outside_spans("text", "repeated_spans").alias("kept"),
        repeats.text_outside_spans("text", "repeated_spans").alias("text"),
    )
    bytes_removed = (F.col("n_bytes") - F.length("kept")).alias("n_removed")
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return deduped_df.select(
        "doc_id", "n_bytes", bytes_removed, "n_spans", digest, "text"
    )


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index all embeddings and find the ten nearest neighbours of every hundredth id."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % QUERY_ID_STEP == 0)
    return index_and_search(embeddings, queries)


def archive_pages(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to indexed WARC files, then read them back and return per-page metadata."""
    folder = output_folder(spark, output_dir, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_pages(warc.read_index(spark, folder), folder).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def export_tokens(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as encoded token ids, then read them back and return their metadata."""
    folder = output_folder(spark, output_dir, "tokens")
    documents = read_table(spark, tables_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(SHARD_TOKENIZER)
    token_shards.write_token_shards(documents, folder, tokenizer_path, SHARD_END_ID)
    tokens_df = token_shards.read_token_shards(spark, folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the known licences that each document matches or contains, as one SPDX expression."""
    matches = licenses.scan_licenses(read_table(spark, tables_dir, "documents"))
    return matches.withColumn(
        "licenses", F.nullif(F.array_join("licenses", " AND "), F.lit(""))
    )


def group_similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the near-duplicate embeddings within each label."""
    return find_embedding_duplicates(read_table(spark, tables_dir, "embeddings"))


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.group_near_duplicates(read_table(spark, tables_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a quality model on the documents, then score each one and flag those to keep."""
    documents = read_table(spark, tables_dir, "documents")
    scored_df = QualityModel.fit(documents).score(documents)
    meets_threshold = F.col("quality_score") >= MIN_SCORE
    return scored_df.select("doc_id", "quality_score", meets_threshold.alias("keep"))


def find_periodic_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's runs of repeated words and locate the most repetitive one."""
    documents = read_table(spark, tables_dir, "documents")
    return periodic_runs.summarize_runs(periodic_runs.with_periodic_runs(documents))


def compress_embeddings(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save codebooks, and return each embedding's four-byte code and quantisation error."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    codebooks = Codebooks.fit(embeddings)
    codebooks.save(
        spark, f"{output_folder(spark, output_dir, 'vector-codes')}/codebooks"
    )
    return with_label_error(materialize(codebooks.encode(embeddings), "codes")).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.digest()).alias("codebooks_sha256"),
    )


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's credentials by known pattern, and list the spans of all its secrets."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    patterns = secret_scans.PATTERNS
    return secret_scans.scan_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in patterns
        ),
        F.sha2(format_spans(filter_by_kind(*patterns)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )
