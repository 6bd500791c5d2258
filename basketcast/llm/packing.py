"""Pack documents into training sequences that each mix the sources in fixed proportions.

Each source is a token queue scheduled by deficit round-robin. In each round a queue is credited its
quantum, sends as many whole packets of tokens as its credit covers, and carries the remainder over
as its deficit. The output fills sequences consecutively, so only the last sequence is padded.

Packets have a fixed size, so a queue's deficit after any number of rounds can be computed in closed
form. Each task can therefore resume the schedule at its own token offset, and the result matches a
sequential run regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm.arrays import (
    to_binary_array,
    expand_counts,
    lengths_to_offsets,
    slice_by_weight,
    split_batches,
)
from basketcast.llm.runtime import Batches, map_arrow_batches, row_key
from basketcast.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    flatten_token_ids,
    build_token_stream,
)
from basketcast.operators.groups import with_row_number

SEQUENCE_LENGTH = 2048
# Every task holds the full schedule in memory: two numbers per source.
MAX_SOURCES = 2**16

# Fixed-point scale for credit, so that deficits are exact integers.
CREDIT_PER_TOKEN = 2**16

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "source string, ids binary"
)


@dataclass(frozen=True)
class DeficitRoundRobin:
    """A deficit round-robin schedule: each queue's credit per round and total token count.

    A queue's last packet may hold fewer than ``packet`` tokens, but is charged as a full packet.
    """

    quanta: np.ndarray
    totals: np.ndarray
    packet: int

    @classmethod
    def of(
        cls,
        weights: Sequence[float],
        totals: Sequence[int],
        round_tokens: int,
        packet_tokens: int = 1,
    ) -> DeficitRoundRobin:
        """Build a schedule that allocates ``round_tokens`` by weight across non-empty queues."""
        active_weights = np.where(np.array(totals) > 0, np.array(weights, float), 0)
        quanta = np.ceil(
            active_weights
            / (active_weights.sum() or 1)
            * round_tokens
            * CREDIT_PER_TOKEN
        )
        return cls(
            np.maximum(quanta, 1).astype(np.int64),
            np.array(totals, np.int64),
            packet_tokens,
        )

    def round_of(self, queue: np.ndarray | int, token_idx: np.ndarray) -> np.ndarray:
        """Return the round in which a queue sends a token. Rounds and tokens are zero-indexed."""
        packet_end = (token_idx // self.packet + 1) * self.packet
        return (packet_end * CREDIT_PER_TOKEN - 1) // self.quanta[queue]

    def sent(self, queue: np.ndarray | int, num_rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue has sent after ``num_rounds`` rounds."""
        total = self.totals[queue]
        credit = (
            np.minimum(num_rounds, self.round_of(queue, total) + 1) * self.quanta[queue]
        )
        return np.minimum(
            credit // (self.packet * CREDIT_PER_TOKEN) * self.packet, total
        )

    def sent_by_others(
        self, queue: np.ndarray, current_round: np.ndarray
    ) -> np.ndarray:
        """Return the cumulative tokens sent by other queues before this queue's turn in a round."""
        rounds, round_idx = np.unique(current_round, return_inverse=True)
        queues = np.arange(len(self.totals))
        total_sent = np.empty_like(current_round)
        for chunk in slice_by_weight(np.full(len(rounds), len(queues)), 2**20):
            sent_before = self.sent(queues, rounds[chunk, None])
            sent_in_round = self.sent(queues, rounds[chunk, None] + 1) - sent_before
            turn_offsets = (
                sent_before.sum(axis=1, keepdims=True)
                + sent_in_round.cumsum(axis=1)
                - sent_in_round
            )
            turn_idx = np.flatnonzero(
                (chunk.start <= round_idx) & (round_idx < chunk.stop)
            )
            total_sent[turn_idx] = turn_offsets[
                round_idx[turn_idx] - chunk.start, queue[turn_idx]
            ]
        return total_sent - self.sent(queue, current_round)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    *,
    sequence_length: int = SEQUENCE_LENGTH,
    weights: Mapping[str | None, float] | None = None,
    round_tokens: int | None = None,
    packet_tokens: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Split ``(doc_id, source, text)`` rows into pieces and assign each a position in a sequence.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in that sequence), ``source`` and ``ids``. Every
    token of every document, including the appended ``eos_id``, belongs to exactly one piece.

    ``weights`` are the target proportions. Unlisted sources and the null source share one queue,
    which uses the weight of the key ``None`` and defaults to the smallest weight. An exhausted
    queue's share is redistributed to the others. Without weights, every source has its own queue
    and every sequence follows the corpus distribution; exceeding ``MAX_SOURCES`` is then an error.

    ``round_tokens`` defaults to the sequence length, so many sources produce short pieces. With a
    larger ``packet_tokens`` a queue accumulates its deficit until it can send that many consecutive
    tokens. Documents are then split far less often, and over any number of rounds a source deviates
    from its share by less than one packet.

    ``seed`` shuffles the documents within a queue, placing duplicate rows independently. Ties on id
    are broken by a hash of the text.

    Null or empty text produces only ``eos_id``, and long text spans as many sequences as needed.
    Rows with a null id are packed normally, extra columns are ignored, and empty input returns no
    pieces.
    """
    if min(sequence_length, packet_tokens, *(weights or {}).values()) <= 0:
        raise ValueError(
            "The lengths of sequences and packets and all weights must be positive"
        )
    df = documents.select("doc_id", F.col("source").cast("string"), "text")
    sources = sorted(set(weights or _collect_sources(df)) - {None})
    source_position = F.array_position(
        F.lit(sources).cast("array<string>"), F.col("source")
    )
    stream = build_token_stream(
        _with_copy_numbers(df).withColumn(
            "queue", F.coalesce(source_position, F.lit(0))
        ),
        tokenizer_path,
        eos_id,
        order=["queue", F.xxhash64("doc_id", F.lit(seed), "copy"), "source"],
        carry=["queue", "source", "copy"],
    )
    token_counts = dict(stream.groupBy("queue").agg(F.sum("n_tokens")).collect())
    queue_weights = totals = [
        token_counts.get(queue, 0) for queue in range(len(sources) + 1)
    ]
    if weights:
        queue_weights = [
            weights.get(source, min(weights.values())) for source in (None, *sources)
        ]
    schedule = DeficitRoundRobin.of(
        queue_weights, totals, round_tokens or sequence_length, packet_tokens
    )
    return map_arrow_batches(
        stream, partial(_split_into_pieces, schedule, sequence_length), _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate pieces into one row per sequence.

    Columns: ``sequence_id``, ``n_tokens`` (excluding padding), the padded ``ids``, and ``segments``,
    the ``(offset, length, doc_id, start)`` of each piece, used to build attention masks.

    ``pieces`` must be the output of ``pack_documents`` for the same ``sequence_length``. This
    guarantees unique offsets within a sequence and limits each group to one sequence, regardless of
    document length. Null document ids are preserved, extra columns are ignored, and empty input
    returns no sequences.
    """
    segment = F.struct("offset", "length", "doc_id", "start").alias("segment")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct(segment, "ids"))).alias("parts"),
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(ids, sequence_length * TOKEN_ID_DTYPE.itemsize, padding).alias("ids"),
        F.col("parts.segment").alias("segments"),
    )


def _collect_sources(df: DataFrame) -> list[str | None]:
    sources = [
        row.source for row in df.select("source").distinct().head(MAX_SOURCES + 1)
    ]
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"Over {MAX_SOURCES} sources are no mixture; name those that need a share"
        )
    return sources


def _with_copy_numbers(df: DataFrame) -> DataFrame:
    """Number duplicate rows in a ``copy`` column. Avoids shuffling the text if ids are unique."""
    if df.groupBy("doc_id").count().where("count > 1").isEmpty():
        return df.withColumn("copy", F.lit(1).cast("long"))
    return with_row_number(df.withColumn("key", row_key()), ["key"], ["source"], "copy")


def _split_into_pieces(
    schedule: DeficitRoundRobin, sequence_length: int, batches: Batches
) -> Batches:
    queue_starts = lengths_to_offsets(schedule.totals)
    packet_tokens = schedule.packet
    for batch in split_batches(batches, "ids"):
        queues = batch["queue"].to_numpy()
        doc_lengths = batch["n_tokens"].to_numpy()
        first_pos = batch["start"].to_numpy() - queue_starts[queues]

        # Split documents by scheduler turn. A queue with a quantum below one packet skips rounds.
        last_pos = first_pos + doc_lengths - 1
        first_round = schedule.round_of(queues, first_pos)
        last_round = schedule.round_of(queues, last_pos)
        doc_idx, step = expand_counts(
            np.minimum(
                last_round - first_round,
                last_pos // packet_tokens - first_pos // packet_tokens,
            )
            + 1
        )
        queue = queues[doc_idx]
        doc_start = first_pos[doc_idx]
        rounds = np.maximum(
            first_round[doc_idx] + step,
            schedule.round_of(queue, doc_start + step * packet_tokens),
        )
        begin = np.maximum(schedule.sent(queue, rounds), doc_start)
        end = np.minimum(
            schedule.sent(queue, rounds + 1), doc_start + doc_lengths[doc_idx]
        )
        interleave_offset = schedule.sent_by_others(queue, rounds)
        begin = begin + interleave_offset
        end = end + interleave_offset
        doc_start = doc_start + interleave_offset

        # Split turns that cross a sequence boundary.
        turn_idx, step = expand_counts(
            (end - 1) // sequence_length - begin // sequence_length + 1
        )
        sequence_id = begin[turn_idx] // sequence_length + step
        position = np.maximum(begin[turn_idx], sequence_id * sequence_length)
        length = (
            np.minimum(end[turn_idx], (sequence_id + 1) * sequence_length) - position
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx[turn_idx]),
                "start": position - doc_start[turn_idx],
                "length": length,
                "doc_tokens": doc_lengths[doc_idx[turn_idx]],
                "sequence_id": sequence_id,
                "offset": position % sequence_length,
                "source": batch["source"].take(doc_idx[turn_idx]),
                "ids": to_binary_array(
                    flatten_token_ids(batch["ids"]), lengths_to_offsets(length)
                ),
            }
        )
