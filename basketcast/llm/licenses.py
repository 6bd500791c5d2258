"""Licence detection by normalized text digest, using only built-in DataFrame functions.

Documents and known licences are normalized to ignore case, punctuation, whitespace, copyright
notices and spelling variants, then hash-joined on the SHA-256 digest of the normalized text.
Only complete segments can match: a full text, paragraph or line, or consecutive lines with the same
prefix and length as a known licence. A licence with one word changed therefore does not match the
original, and neither does a sentence that only mentions one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm.license_texts import (
    EQUIVALENT_PHRASES,
    EQUIVALENT_SPELLINGS,
    LONG_LICENSES,
    iter_known_texts,
)
from basketcast.llm.runtime import row_key, materialize
from basketcast.sources.tables import create_local_table

MAX_BROADCAST_DIGESTS = 200_000

# A licence with at least this many normalized characters may span several paragraphs, so it is
# also searched for by prefix across consecutive lines.
_MIN_RUN_LENGTH, _OPENING_LENGTH = 150, 12

# The copyright holder's name extends to the end of the line or the first licence terms keyword.
_LICENSE_TERMS_PATTERN = (
    "permission|redistribution|licen[cs]ed|released|distributed|this|use|is|may|must"
)
_HOLDER_PATTERN = rf"(?:(?!\b(?:{_LICENSE_TERMS_PATTERN})\b)[^\n])*+"
# Matches a copyright notice line, but not licence text that happens to wrap before "copyright".
_COPYRIGHT_LINE_PATTERN = (
    r"\n[^\p{L}\p{N}\n©(]*+(?:©|\(c\) *\d{4}|copyright\b(?! *(?:[-,.;\"'\r\n]|\z|"
    r"(?:and|or|on|if|are|notices?|holders?|owners?|ownership|laws?|licen[cs]e|interest|treaty|"
    r"disclaimer|statement|permission|doctrines|resulting|the software|the library)\b)))"
)
_DATED_COPYRIGHT_PATTERN = r"copyright *(?:©|\(c\))? *\d{4}"
_PUNCTUATION_PATTERN = r"[^a-z &\n\p{L}\p{N}]+"
_ALL_RIGHTS_RESERVED = "allrightsreserved"
_PHRASE_REPLACEMENTS = {_ALL_RIGHTS_RESERVED: "", **EQUIVALENT_PHRASES}
_CATALOG_SCHEMA = "license_id string, digest string, opening string, length int"


def normalize_lines(text: Column) -> Column:
    """Normalize case and spelling, strip copyright notices, keep letters, digits and newlines."""
    lines = F.concat(F.lit("\n"), F.lower(F.coalesce(text.cast("string"), F.lit(""))))
    lines = F.regexp_replace(lines, _COPYRIGHT_LINE_PATTERN + _HOLDER_PATTERN, "\n")
    lines = F.regexp_replace(lines, _DATED_COPYRIGHT_PATTERN + _HOLDER_PATTERN, "")
    lines = F.regexp_replace(lines, _PUNCTUATION_PATTERN, "")
    return _replace_all(lines, {"&": "and", " ": "", **EQUIVALENT_SPELLINGS})


def normalize_for_digest(lines: Column) -> Column:
    """Prepare lines from ``normalize_lines`` for hashing, ignoring line wrapping.

    "All rights reserved" is treated as part of the copyright notice and is also removed.
    """
    return _replace_all(lines, {"\n": "", **_PHRASE_REPLACEMENTS})


def compute_license_digests(licenses: DataFrame) -> DataFrame:
    """Build catalog rows from ``(license_id, text)``, dropping texts that normalize to empty."""
    normalized = licenses.select(
        "license_id",
        normalize_for_digest(normalize_lines(F.col("text"))).alias("wording"),
    )
    return normalized.where("wording != ''").select(
        "license_id",
        F.sha2("wording", 256).alias("digest"),
        F.substring("wording", 1, _OPENING_LENGTH).alias("opening"),
        F.length("wording").alias("length"),
    )


def load_builtin_catalog(spark: SparkSession) -> DataFrame:
    """Load the built-in catalog. To extend it, union it with ``compute_license_digests`` output."""
    texts = create_local_table(
        spark, iter_known_texts(), "license_id string, text string"
    )
    long_licenses = [
        (name, digest, *metadata) for (name, *metadata), digest in LONG_LICENSES.items()
    ]
    return compute_license_digests(texts).union(
        create_local_table(spark, long_licenses, _CATALOG_SCHEMA)
    )


def scan_licenses(documents: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Match ``(doc_id, text)`` rows against a digest catalog, by default ``load_builtin_catalog``.

    Returns one row per document: ``doc_id``, ``digest`` (of the full text), ``licenses`` (sorted
    ids of the licences matching the full text or, if none do, contained in it), ``is_license``
    (whether the full text is a licence) and ``reserves_rights`` (whether "All rights reserved"
    appears outside a copyright notice). A digest shared by several licences matches all of them.

    Null text is treated as empty and matches nothing, and long text is not truncated. Duplicate
    rows are deduplicated, null ids are preserved, extra columns are ignored, and empty input
    returns an empty DataFrame.
    """
    catalog = (
        load_builtin_catalog(documents.sparkSession) if catalog is None else catalog
    )
    catalog = materialize(catalog.dropna().distinct(), "license-digests")
    join_strategy = (
        "broadcast" if catalog.count() <= MAX_BROADCAST_DIGESTS else "shuffle_hash"
    )
    catalog_digests = catalog.select("license_id", "digest").hint(join_strategy)

    parts = F.array_remove(
        F.concat(F.split("lines", "\n\n+"), F.split("lines", "\n")), ""
    )
    segments = F.array_distinct(
        F.concat(F.array("lines"), "parts", _find_long_license_candidates(catalog))
    )
    segment = F.col("unit")
    is_full_text = F.col("place") == 0
    reserves_rights = (is_full_text & segment.contains(_ALL_RIGHTS_RESERVED)).alias(
        "reserves_rights"
    )
    return (
        documents.select(
            row_key().alias("key"), normalize_lines(F.col("text")).alias("lines")
        )
        .withColumn("parts", parts)
        .select("key", segments.alias("units"))
        .select("key", F.posexplode_outer("units").alias("place", "unit"))
        .select(
            "key",
            "place",
            F.sha2(normalize_for_digest(segment), 256).alias("digest"),
            reserves_rights,
        )
        .join(catalog_digests, "digest", "left")
        .where(is_full_text | F.col("license_id").isNotNull())
        .groupBy("key")
        .agg(
            F.max(F.when(is_full_text, F.col("digest"))).alias("digest"),
            F.collect_set(F.when(is_full_text, F.col("license_id"))).alias(
                "as_a_whole"
            ),
            F.collect_set("license_id").alias("anywhere"),
            F.bool_or("reserves_rights").alias("reserves_rights"),
        )
        .withColumn("is_license", F.size("as_a_whole") > 0)
        .withColumn(
            "licenses", F.sort_array(F.expr("if(is_license, as_a_whole, anywhere)"))
        )
        .withColumn("doc_id", F.col("key.id"))
        .select("doc_id", "digest", "licenses", "is_license", "reserves_rights")
    )


def _find_long_license_candidates(catalog: DataFrame) -> Column:
    """Extract spans of complete ``lines`` with the same prefix and length as a long licence.

    A licence is only tried if one of the ``parts`` starts with its prefix, so most texts skip the
    search. The query plan embeds one short regex per long licence in the catalog.
    """
    patterns_by_prefix = defaultdict(list)
    long_licenses = catalog.where(F.col("length") >= _MIN_RUN_LENGTH).select(
        "opening", "length"
    )
    for prefix, length in sorted(set(long_licenses.collect())):
        span_pattern = (
            rf"{_wrap_tolerant_pattern(prefix)}(?:\n*+[^\n]){{{length - len(prefix)}}}+"
        )
        patterns_by_prefix[prefix].append(rf"\n(?=({span_pattern})(?:\n|\z))")
    entries = (F.lit(item) for entry in patterns_by_prefix.items() for item in entry)
    lookup = F.create_map(*entries).cast("map<string, array<string>>")

    def get_patterns(part: Column) -> Column:
        leading_text = F.replace(F.substring(part, 1, 2 * _OPENING_LENGTH), F.lit("\n"))
        patterns = F.try_element_at(
            lookup, F.substring(leading_text, 1, _OPENING_LENGTH)
        )
        return F.coalesce(patterns, F.array())

    lines = F.col("lines")
    for old, new in _PHRASE_REPLACEMENTS.items():
        lines = F.regexp_replace(lines, _wrap_tolerant_pattern(old), new)
    candidate_patterns = F.array_distinct(F.flatten(F.transform("parts", get_patterns)))
    return F.flatten(
        F.transform(
            candidate_patterns, lambda pattern: F.regexp_extract_all(lines, pattern)
        )
    )


def _wrap_tolerant_pattern(characters: str) -> str:
    return r"\n*".join(characters)


def _replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
