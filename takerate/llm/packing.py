"""Pack documents into as few training sequences as possible, splitting only those longer than a sequence.

Packing uses only piece lengths. Pieces are ranked by length and distributed round-robin into bounded-size
shards, so each shard matches the corpus's length distribution however sources and duplicates are spread.
Each shard is packed by bin completion. The least-filled sequence of each shard is then treated as a single
piece, and these remainders are packed recursively. Token ids are joined to the placements afterwards.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takerate.llm.arrays import binary_array, lengths_to_offsets, raw_bytes
from takerate.llm.bin_completion import pack_sizes
from takerate.llm.byte_pairs import BatchEncoder
from takerate.llm.frames import (
    apply_batched_udf,
    unique_column_name,
    materialize_and_clean_shuffle,
    whole_text,
)
from takerate.operators.running import with_row_number

TOKENIZE_BATCH_BYTES = 12 << 20
PIECES_TYPE = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
PLACEMENT_SCHEMA = "row bigint, sequence_id bigint, offset bigint, rest bigint"


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it into pieces if it exceeds ``capacity`` tokens.

    Returns ``doc_id``, a zero-based ``piece`` index, its ``start`` and ``length`` in the document's tokens, and
    the ``ids`` as little-endian uint32. Only a document's first piece can be partial. A null or empty text yields
    just the EOS token. Rows with null or duplicate ids are processed normally; other columns are ignored.
    """
    encoder = BatchEncoder.from_file(tokenizer_path)

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        data, offsets = raw_bytes(encoder.encode(texts))
        ids = np.insert(data.view("<u4"), offsets[1:] // 4, eos_id)
        n_tokens = np.diff(offsets) // 4 + 1
        n_pieces = -(-n_tokens // capacity)
        doc_offsets = lengths_to_offsets(n_pieces)
        piece_idx = np.arange(doc_offsets[-1]) - np.repeat(doc_offsets[:-1], n_pieces)
        end = (
            np.repeat(n_tokens - (n_pieces - 1) * capacity, n_pieces)
            + piece_idx * capacity
        )
        length = np.minimum(end, capacity)
        fields = [
            piece_idx.astype(np.int32),
            end - length,
            length,
            binary_array(ids, lengths_to_offsets(length)).cast(pa.binary()),
        ]
        return pa.ListArray.from_arrays(
            doc_offsets,
            pa.StructArray.from_arrays(fields, ["piece", "start", "length", "ids"]),
        )

    tokenized = docs.select(
        "doc_id",
        apply_batched_udf(
            tokenize_batch, PIECES_TYPE, whole_text(), TOKENIZE_BATCH_BYTES
        ).alias("pieces"),
    )
    return tokenized.select("doc_id", F.inline("pieces"))


def _assign_placements(
    lengths: DataFrame, capacity: int, shard_pieces: int, completions_per_piece: int
) -> DataFrame:
    """Assign each ``row`` a ``sequence_id`` and ``offset`` by ``length``. A sequence takes its first row's id."""

    def pack_shard(shard: pa.Table) -> pa.Table:
        sizes = shard["length"].to_pylist()
        rows_by_size = defaultdict(list)
        for size, row in sorted(zip(sizes, shard["row"].to_pylist())):
            rows_by_size[size].append(row)
        sequences = pack_sizes(
            sizes, capacity, completions_per_piece * max(len(sizes), shard_pieces)
        )
        placements = []
        least_filled = min(sequences, key=sum)
        for sequence in sequences:
            rows, remainder = [rows_by_size[size].pop() for size in sequence], (
                sum(sequence) if sequence is least_filled else 0
            )
            placements.extend(
                (row, rows[0], offset, remainder)
                for row, offset in zip(rows, lengths_to_offsets(sequence))
            )
        return pa.table(
            list(np.array(placements).T), ["row", "sequence_id", "offset", "rest"]
        )

    n_shards = max(-(-lengths.count() // shard_pieces), 1)
    if n_shards == 1:
        return (
            lengths.withColumn("shard", F.lit(0))
            .groupBy("shard")
            .applyInArrow(pack_shard, PLACEMENT_SCHEMA)
            .drop("rest")
        )
    ranked = with_row_number(lengths, [], ["length", "row"], "rank")
    # Alternate the round-robin direction so the first shard doesn't get the shortest piece of every round.
    cycle_position = F.col("rank") % (2 * n_shards)
    sharded = ranked.withColumn(
        "shard", F.least(cycle_position, 2 * n_shards - 1 - cycle_position)
    )
    placements = materialize_and_clean_shuffle(
        sharded.groupBy("shard").applyInArrow(pack_shard, PLACEMENT_SCHEMA)
    )
    remainders = placements.filter("rest > 0 AND offset = 0").select(
        "row", F.col("rest").alias("length")
    )
    reassignments = _assign_placements(
        remainders, capacity, shard_pieces, completions_per_piece
    ).toDF("sequence_id", "host", "shift")
    repacked = (
        placements.filter("rest > 0")
        .join(reassignments, "sequence_id")
        .select("row", "host", F.expr("offset + shift"))
    )
    return placements.filter("rest = 0").drop("rest").union(repacked)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    shard_pieces: int = 4096,
    completions_per_piece: int = 2,
) -> DataFrame:
    """Add or replace the ``sequence_id`` and ``offset`` of each row. Each ``length`` must be 1 to ``capacity``.

    Pieces in a sequence are contiguous from offset 0. Every row gets its own placement, including duplicates.
    The search in each shard examines at most ``completions_per_piece * shard_pieces`` bin completions, then
    returns the best solution found.
    """
    if shard_pieces < 2:
        raise ValueError("a shard has at least two pieces")
    row_id_col = unique_column_name(pieces, "row")
    indexed = materialize_and_clean_shuffle(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    if not indexed.filter(
        ~F.col("length").between(1, capacity).eqNullSafe(True)
    ).isEmpty():
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    full_pieces = indexed.filter(F.col("length") == capacity)
    partial_pieces = indexed.filter(F.col("length") < capacity)
    placements = _assign_placements(
        partial_pieces.select(F.col(row_id_col).alias("row"), "length"),
        capacity,
        shard_pieces,
        completions_per_piece,
    )
    full_sequences = full_pieces.withColumns(
        {"sequence_id": F.col(row_id_col), "offset": F.lit(0).cast("bigint")}
    )
    return full_sequences.unionByName(
        partial_pieces.join(placements.withColumnRenamed("row", row_id_col), row_id_col)
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's ordered ``doc_ids`` and ``offsets``, total ``length`` and concatenated ``ids``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        "length",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )
