"""Detect credentials in documents using regular expressions and randomness tests.

Three regexes match well-known secret formats. In addition, every long token that is valid in a
supported encoding is scored by the tests in ``randomness``. The p-value threshold is learned from
the corpus separately for each stratum (encoding and length bucket), because the tests have less
power on short tokens and because words are common in some strata and absent from others.

Texts are read once and never shuffled. The thresholds come from a histogram over all distinct
tokens, so duplicate tokens count only once.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

from basketcast.llm.arrays import split_batches
from basketcast.llm.randomness import combined_p_value, infer_encoding
from basketcast.llm.runtime import Batches, map_arrow_batches, materialize, utf8_bytes

_SECRET_NAME_PATTERN = "(?ai:password|passwd|secret|token|api_?key)"
# Match an assignment to a name in _SECRET_NAME_PATTERN, a cloud access key id or a long hex string.
# Each value is (regex, minimum length). Group 1 captures the secret; shorter secrets are dropped.
PATTERNS = {
    "assign": (
        re.compile(
            rf"""{_SECRET_NAME_PATTERN}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*PATTERNS, RANDOM_KIND)

# Tokens below this length or bit capacity are too short to be keys or to be tested for randomness.
MIN_TOKEN_LENGTH, MIN_TOKEN_BITS = 16, 64
_MIN_DECIMAL_LENGTH = math.ceil(MIN_TOKEN_BITS / math.log2(10))
_TOKEN_PATTERN = re.compile(rf"([A-Za-z0-9+/_-]{{{MIN_TOKEN_LENGTH},}})={{0,2}}")
_TOKEN_PART_PATTERN = re.compile(rf"([A-Za-z0-9]{{{MIN_TOKEN_LENGTH},}})")

# P-values are binned into levels: level k has the exclusive lower bound P_VALUE_THRESHOLDS[k].
# Non-random tokens rarely fall in the levels up to _CLEAR_LEVEL, where p > 1/4.
P_VALUE_THRESHOLDS = np.append(2 ** (-np.arange(1, 64) / 2), 0)
_CLEAR_LEVEL = 3

_SPAN_FIELDS = "start: bigint, kind: int, end: bigint, secret_start: bigint"
_FINDINGS_TYPE = (
    f"array<struct<{_SPAN_FIELDS}, stratum: string, level: int, token: bigint>>"
)


def scan_secrets(
    documents: DataFrame,
    false_alarm_rate: float = 0.05,
    false_dismissal_rate: float = 0.01,
) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, a list of ``(kind, start, end, secret_start)``, per row.

    Offsets are in code points and ``end`` is exclusive. ``secret_start`` skips the name in an
    assignment. Spans are sorted by start, then in ``SECRET_KINDS`` order. They may overlap, but a
    ``random`` span is omitted if regex matches already cover it.

    In each stratum, an estimated fraction ``false_alarm_rate`` of the tokens classified as random
    are false positives. A token is always excluded if the Benjamini-Hochberg procedure finds it
    non-random at ``false_dismissal_rate``. Neither rate affects matches of ``PATTERNS``.

    A null or empty text yields an empty list. Texts of any length are scanned in full, in linear
    time. Every row gets a result, including duplicates and rows with a null id. Extra columns are
    ignored, and empty input produces empty output.
    """
    texts_df = documents.select("doc_id", utf8_bytes("text").alias("text"))
    scan = partial(_scan_batches, to_arrow_type(DataType.fromDDL(_FINDINGS_TYPE)))
    schema = f"{texts_df.drop('text').schema.toDDL()}, findings {_FINDINGS_TYPE}"
    findings_df = materialize(
        map_arrow_batches(texts_df, scan, schema), "secret-findings"
    )

    cutoffs = {
        stratum: find_random_cutoff_level(
            counts, false_alarm_rate, false_dismissal_rate
        )
        for stratum, counts in _collect_token_histograms(findings_df).items()
    }
    cutoff_map = F.map_from_arrays(
        F.lit(list(cutoffs)).cast("array<string>"),
        F.lit(list(cutoffs.values())).cast("array<int>"),
    )

    def passes_cutoff(finding: Column) -> Column:
        return finding.stratum.isNull() | (
            finding.level <= F.try_element_at(cutoff_map, finding.stratum)
        )

    def to_span(finding: Column) -> Column:
        offsets = (
            finding[name].alias(name) for name in ("start", "end", "secret_start")
        )
        return F.struct(
            F.get(F.lit(list(SECRET_KINDS)), finding.kind).alias("kind"), *offsets
        )

    reported = F.filter(
        "findings", lambda finding: finding.kind.isNotNull() & passes_cutoff(finding)
    )
    return findings_df.select(
        "doc_id", F.transform(F.sort_array(reported), to_span).alias("secrets")
    )


def find_random_cutoff_level(
    counts: np.ndarray, false_alarm_rate: float, false_dismissal_rate: float
) -> int:
    """Return the last level classified as random in one stratum's token histogram, or -1 if none.

    Random tokens have uniform p-values, so their number is estimated from the levels up to
    ``_CLEAR_LEVEL`` (Storey, 2002). Any excess at lower p-values is considered non-random once it
    exceeds twice the standard error of that estimate. This margin matters for small strata.
    """
    cumulative = np.cumsum(counts)
    total = counts.sum()
    scale = np.maximum(
        (1 - P_VALUE_THRESHOLDS) / (1 - P_VALUE_THRESHOLDS[_CLEAR_LEVEL]), 1
    )
    expected = (cumulative[_CLEAR_LEVEL] + 1) * scale
    exceeds_expected = (1 - false_alarm_rate) * cumulative > expected + 2 * np.sqrt(
        expected * (scale - 1)
    )
    upper_bounds = np.append(1, P_VALUE_THRESHOLDS[:-1])
    tail_counts = total - cumulative + counts
    is_non_random = upper_bounds * total <= false_dismissal_rate * tail_counts
    return int(np.argmax(np.append(exceeds_expected | is_non_random, True))) - 1


def _collect_token_histograms(findings_df: DataFrame) -> dict[str, np.ndarray]:
    """Count distinct tokens by stratum and level (at most 9 encodings x 54 lengths x 64 levels)."""
    tokens_df = findings_df.select(F.inline("findings")).where(
        F.col("stratum").isNotNull()
    )
    counts_df = tokens_df.groupBy("stratum", "level").agg(F.count_distinct("token"))
    histograms = defaultdict(lambda: np.zeros(len(P_VALUE_THRESHOLDS), np.int64))
    for stratum, level, count in counts_df.collect():
        histograms[stratum][level] = count
    return histograms


def _scan_batches(findings_type: pa.DataType, batches: Batches) -> Batches:
    for batch in split_batches(batches, "text"):
        findings = [
            _scan_text(text.decode(errors="replace"))
            for text in batch["text"].to_pylist()
        ]
        yield batch.drop_columns("text").append_column(
            "findings", pa.array(findings, findings_type)
        )


def _scan_text(text: str) -> list[tuple]:
    """Return regex matches followed by scored tokens.

    Tokens covered by regex matches have a null kind but still count toward the histograms.
    """
    findings, covered = [], bytearray(len(text))
    for kind, (pattern, min_length) in enumerate(PATTERNS.values()):
        for match in pattern.finditer(text):
            if len(match[1]) >= min_length:
                findings.append(
                    (match.start(), kind, match.end(), match.start(1), None, None, None)
                )
                covered[match.start() : match.end()] = b"\1" * len(match[0])
    for match, encoding in _iter_tokens(text):
        token, (start, end) = match[1], match.span()
        kind = (
            SECRET_KINDS.index(RANDOM_KIND)
            if covered.find(0, start, match.end(1)) >= 0
            else None
        )
        stratum = f"{encoding}/{int(2 * math.log2(len(token)))}"
        level = np.count_nonzero(
            P_VALUE_THRESHOLDS[:-1] >= combined_p_value(token, encoding)
        )
        digest = xxh3_64_intdigest(token.encode()) - 2**63
        findings.append((start, kind, end, start, stratum, level, digest))
    return findings


def _iter_tokens(text: str) -> Iterator[tuple[re.Match, str]]:
    """Yield candidate tokens with their encodings.

    Alphanumeric segments are also checked separately, to catch keys after a prefix or in a path.
    """
    for full_match in _TOKEN_PATTERN.finditer(text):
        parts = (
            ()
            if full_match[1].isalnum()
            else _TOKEN_PART_PATTERN.finditer(text, *full_match.span(1))
        )
        for match in (full_match, *parts):
            encoding = infer_encoding(match[1])
            if encoding and (
                encoding != "decimal" or len(match[1]) >= _MIN_DECIMAL_LENGTH
            ):
                yield match, encoding
