"""Pack tokenized documents into training sequences using best-fit-decreasing bin packing.

A document longer than a sequence is split into full sequences and a remainder; no other document is
split (Ding et al., "Fewer truncations improve language modeling", 2024). Segments are
hash-partitioned into shards of bounded size, which also mixes the sources, and each shard is packed
by one task. The result does not depend on how the input is partitioned.

A shard consists of two NumPy files. `shard-N.ids.npy` is the token id matrix, one sequence per row,
ready for memory mapping. `shard-N.layout.npz` has these arrays:

- `position_ids`: a matrix shaped like the ids that restarts at 0 for each segment; 0 for padding;
- `segment_offsets`: the index of each row's first segment in the following three arrays;
- `segment_ends`: the cumulative segment lengths within each row;
- `doc_ids`, `doc_offsets`: each segment's document id and token offset within that document.
"""

import io
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.byte_pairs import BytePairEncoder
from skyledger.llm.files import create_output_folder, list_files, new_file, open_file
from skyledger.llm.ragged import Ragged, lengths_to_offsets, slice_text_batches
from skyledger.session import register_module_by_value
from skyledger.sources.folders import materialize

register_module_by_value(__name__)

TEXT_BYTES_PER_BATCH = 8 << 20
TOKENS_PER_BATCH = 1 << 20
SEQUENCE_SCHEMA = (
    "shard long, sequence long, n_tokens int, input_ids array<int>, cu_seqlens array<int>,"
    " position_resets array<int>, doc_ids array<long>, doc_offsets array<long>"
)


class CapacityTree:
    """A segment tree that indexes open bins by their free space.

    There is a leaf for each possible amount of free space. It stores that amount if some bin has
    exactly that much free, else 0. An internal node stores the maximum of its children, so finding
    the best fit takes one root-to-leaf traversal regardless of the number of bins.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most[node] = free_space if self._bins[free_space] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])

    def put(self, bin_id: int, free_space: int) -> None:
        """Insert a bin with the given free space."""
        self._bins[free_space].append(bin_id)
        self._refresh(free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `size` and return its id and free space, or None if none fits."""
        if self._most[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < size)
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        self._refresh(free_space)
        return bin_id, free_space


def pack_best_fit(sizes: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack items of size 1 to `capacity` in order; return each item's bin id and offset in it."""
    tree = CapacityTree(capacity)
    num_bins = 0
    placements = []
    for size in sizes:
        bin_id, free_space = tree.take_tightest(size) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        placements.append((bin_id, capacity - free_space))
        tree.put(bin_id, free_space - size)
    return tuple(np.array(placements, np.int64).reshape(-1, 2).T)


def _tokenize_into_segments(
    batches: Iterator[pa.RecordBatch], encoder: BytePairEncoder, length: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, TEXT_BYTES_PER_BATCH):
        tokens = encoder.encode(batch["text"])
        ids = np.insert(tokens.values, tokens.offsets[1:], encoder.end_id)
        segment_counts = tokens.lengths // length + 1
        rows = np.repeat(np.arange(len(batch)), segment_counts)
        doc_offsets = (
            np.arange(len(rows)) - lengths_to_offsets(segment_counts)[rows]
        ) * length
        segments = Ragged(
            ids, np.append(tokens.offsets[rows] + rows + doc_offsets, len(ids))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "offset": doc_offsets,
                "ids": segments.to_binary(),
            }
        )


def _write_shard(segments: pa.Table, folder: str, length: int, end_id: int) -> pa.Table:
    id_dtype = np.min_scalar_type(end_id)
    tie_breakers = [(name, "ascending") for name in ("doc_id", "offset", "ids")]
    segments = segments.sort_by([("bytes", "descending"), *tie_breakers])
    sizes = segments["bytes"].to_numpy() // id_dtype.itemsize
    rows, starts = pack_best_fit(sizes.tolist(), length)

    ids = np.full((rows.max() + 1, length), end_id, id_dtype)
    positions = np.zeros(ids.shape, np.min_scalar_type(length))
    for row, start, size, tokens in zip(rows, starts, sizes, segments["ids"]):
        ids[row, start : start + size] = np.frombuffer(tokens.as_buffer(), id_dtype)
        positions[row, start : start + size] = np.arange(size)

    shard_id = segments["shard"][0].as_py()
    order = np.lexsort((starts, rows))
    layout = io.BytesIO()
    np.savez_compressed(
        layout,
        position_ids=positions,
        segment_offsets=lengths_to_offsets(np.bincount(rows)),
        segment_ends=(starts + sizes)[order].astype(np.int32),
        doc_ids=segments["doc_id"].to_numpy()[order],
        doc_offsets=segments["offset"].to_numpy()[order],
    )
    with new_file(folder, f"shard-{shard_id:06d}.layout.npz") as file:
        file.write(layout.getbuffer())
    with new_file(folder, f"shard-{shard_id:06d}.ids.npy") as file:
        np.save(file, ids)
    return pa.table(
        {"shard": [shard_id], "sequences": [len(ids)], "tokens": [int(sizes.sum())]}
    )


def write_packed(
    documents: DataFrame,
    encoder: BytePairEncoder,
    folder: str,
    sequence_length: int = 2048,
    shard_text_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize and pack rows (`doc_id`, `text`) into a new folder; return one row per shard.

    Every document is followed by the end-of-text token, which is also the padding token, so a null
    or empty text becomes that single token. Duplicate rows are kept, and a null id is stored as -1.
    Segments of equal length are packed in document id order. Other columns are ignored; an empty
    table gives an empty folder.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    output_folder = create_output_folder(documents.sparkSession, folder)
    end_id = encoder.end_id
    doc_id = F.nvl(F.col("doc_id").cast("long"), F.lit(-1))
    texts_df = documents.select(doc_id.alias("doc_id"), "text")
    total_bytes = (
        texts_df.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 1)).first()[0] or 0
    )
    shard_id = F.pmod(
        F.xxhash64("doc_id", "offset", "ids"),
        F.lit(total_bytes // shard_text_bytes + 1),
    )
    tokenize = partial(_tokenize_into_segments, encoder=encoder, length=sequence_length)

    def write_group(segments: pa.Table) -> pa.Table:
        return _write_shard(segments, output_folder, sequence_length, end_id)

    return materialize(
        texts_df.mapInArrow(tokenize, "doc_id long, offset long, ids binary")
        .withColumns({"shard": shard_id, "bytes": F.length("ids")})
        .groupBy("shard")
        .applyInArrow(write_group, "shard long, sequences long, tokens long")
    )


def _read_shard(path: str) -> Iterator[pa.RecordBatch]:
    with open_file(path) as file:
        ids = np.load(io.BytesIO(file.read()))
    with open_file(path.removesuffix("ids.npy") + "layout.npz") as file:
        layout = np.load(io.BytesIO(file.read()))
    offsets = layout["segment_offsets"]
    ends = layout["segment_ends"]
    row_indices = np.arange(len(ids) + 1)
    cu_seqlens = Ragged(np.insert(ends, offsets[:-1], 0), offsets + row_indices)
    position_resets = Ragged(
        np.delete(cu_seqlens.values, cu_seqlens.offsets[1:] - 1), offsets
    )
    sequences = pa.table(
        {
            "shard": np.full(len(ids), int(re.findall(r"shard-(\d+)", path)[-1])),
            "sequence": row_indices[:-1],
            "n_tokens": ends[offsets[1:] - 1],
            "input_ids": Ragged(
                ids.ravel().astype(np.int32), row_indices * ids.shape[1]
            ).to_lists(),
            "cu_seqlens": cu_seqlens.to_lists(),
            "position_resets": position_resets.to_lists(),
            "doc_ids": Ragged(layout["doc_ids"], offsets).to_lists(),
            "doc_offsets": Ragged(layout["doc_offsets"], offsets).to_lists(),
        }
    )
    yield from sequences.to_batches(TOKENS_PER_BATCH // ids.shape[1] + 1)


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            yield from _read_shard(path)


def read_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards in a folder into a DataFrame with one row per sequence.

    `cu_seqlens` starts with 0 and ends with `n_tokens`; ids after that are padding.
    `position_resets`, `doc_ids` and `doc_offsets` have one entry per segment.
    """
    return list_files(spark, folder, "shard-*.ids.npy").mapInArrow(
        _read_shards, SEQUENCE_SCHEMA
    )
