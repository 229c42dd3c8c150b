"""Exact token counts from a finite-state transducer, without materializing the tokens.

Texts are split into fixed-size chunks regardless of word boundaries, and the chunks of a long text
are counted by different tasks. A task does not know its chunk's entry state, so it computes the
chunk's state map: the exit state and emitted token count for every entry state. Maps compose
associatively, and a prefix scan over a text's maps gives its running count.

Whitespace that follows non-whitespace is a synchronization point: every state flushes its buffered
input and then behaves like the start state. A map therefore does not need to enumerate states. It
stores the text before the first synchronization point, which must be run from the entry state, the
token count between the first and last points, and the remaining text, which determines the exit state.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.ragged import Ragged, distinct_words, slice_text_batches
from skyledger.llm.transducer import CountingTransducer, MergeTable
from skyledger.session import register_module_by_value

register_module_by_value(__name__)

TEXT_BYTES_PER_BATCH = 4 << 20
ROW_KEY = ["doc_id", "text_hash", "n_bytes"]
Item = TypeVar("Item")


class StateMap(NamedTuple):
    """The effect of a text span on the transducer. `tail` is None if it has no synchronization point."""

    head: str
    emitted: int
    tail: str | None


# Resets every state to the start state. Applied at the start and end of a text.
TEXT_BOUNDARY = StateMap("", 0, "")


def compose(machine: CountingTransducer, left: StateMap, right: StateMap) -> StateMap:
    """Compose the state maps of two consecutive text spans."""
    if left.tail is None:
        return right._replace(head=left.head + right.head)
    if right.tail is None:
        return left._replace(tail=left.tail + right.head)
    boundary_token_count = machine.count(left.tail + right.head)
    return StateMap(
        left.head, left.emitted + boundary_token_count + right.emitted, right.tail
    )


def prefix_scan(
    items: list[Item], combine: Callable[[Item, Item], Item]
) -> Iterator[Item]:
    """Yield the inclusive prefix scan under an associative operation (Ladner and Fischer, 1980)."""
    if len(items) < 2:
        yield from items
        return
    yield items[0]
    pairs = list(map(combine, items[::2], items[1::2]))
    for i, prefix in enumerate(prefix_scan(pairs, combine), 1):
        yield prefix
        if 2 * i < len(items):
            yield combine(prefix, items[2 * i])


def compute_state_maps(machine: CountingTransducer, chunks: pa.Array) -> list[StateMap]:
    """Compute the state map of each chunk, running the transducer once per distinct word."""
    unique_words, word_ids = distinct_words(Ragged.of_bytes(chunks), b" \t\n\r")
    words = unique_words.cast(pa.string()).to_numpy(False)
    counts = np.fromiter(map(machine.count, words), np.int64, len(words))
    state_maps = []
    for row in np.split(word_ids.values, word_ids.offsets[1:-1]):
        tail = words[row[-1]] if len(row) > 1 else None
        state_maps.append(
            StateMap("".join(words[row[:1]]), int(counts[row[1:-1]].sum()), tail)
        )
    return state_maps


def _get_transducer(shared: Broadcast) -> CountingTransducer:
    """Return the worker's transducer, cached on the broadcast so later tasks reuse its transitions."""
    if "machine" not in shared.value:
        shared.value["machine"] = CountingTransducer(MergeTable(**shared.value))
    return shared.value["machine"]


def _map_chunks(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, TEXT_BYTES_PER_BATCH):
        heads, token_counts, tails = zip(
            *compute_state_maps(_get_transducer(shared), batch["text"])
        )
        key_columns = {name: batch[name] for name in (*ROW_KEY, "chunk")}
        state_map_columns = {
            "head": heads,
            "emitted": token_counts,
            "tail": pa.array(tails, pa.string()),
        }
        yield pa.record_batch({**key_columns, **state_map_columns})


def _scan_texts(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    combine = partial(compose, _get_transducer(shared))

    def compute_running_counts(chunks: list[dict]) -> list[int]:
        state_maps = [
            StateMap(chunk["head"], chunk["emitted"], chunk["tail"]) for chunk in chunks
        ]
        return [
            prefix.emitted
            for prefix in prefix_scan(
                [TEXT_BOUNDARY, *state_maps, TEXT_BOUNDARY], combine
            )
        ]

    for batch in batches:
        running_counts = pa.array(
            map(compute_running_counts, batch["maps"].to_pylist()), pa.list_(pa.int64())
        )
        yield batch.drop_columns("maps").append_column("running", running_counts)


def _split_into_chunks(documents_df: DataFrame, chunk_chars: int) -> DataFrame:
    """Split texts into chunks. The first stays in its input partition and the rest are repartitioned."""
    text = F.nvl(F.col("text"), F.lit(""))
    keyed_df = documents_df.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text).alias("text_hash"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        text.alias("text"),
    )
    first_chunks_df = keyed_df.withColumns(
        {"chunk": F.lit(0), "text": F.left("text", F.lit(chunk_chars))}
    )
    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk_chars}}}+"), 0)
    remaining_chunks_df = (
        keyed_df.filter(F.col("n_bytes") > chunk_chars)
        .select(*ROW_KEY, F.posexplode(chunks).alias("chunk", "text"))
        .filter("chunk > 0")
    )
    return first_chunks_df.unionByName(
        remaining_chunks_df.repartition(*ROW_KEY, "chunk")
    )


def count_tokens(
    documents_df: DataFrame,
    merge_table: MergeTable,
    limit: int = 1024,
    chunk_chars: int = 16_384,
) -> DataFrame:
    """Compute `n_bytes`, `n_tokens` and an `over_limit` flag for each (`doc_id`, `text`) row.

    Counts match the `tokenizers` library; a special token within a text counts as one token.
    `running_tokens` starts at 0, lists the cumulative token count of the words completed by the end
    of each chunk, and ends with the total. Use it to truncate a long text to a token budget.

    Null or empty text has zero tokens. Every input row produces an output row, including duplicates
    and rows with a null id. Other columns are ignored, and empty input returns an empty result.
    """
    shared = documents_df.sparkSession.sparkContext.broadcast(dict(vars(merge_table)))
    state_maps_df = _split_into_chunks(documents_df, chunk_chars).mapInArrow(
        partial(_map_chunks, shared=shared),
        "doc_id long, text_hash long, n_bytes long, chunk int,"
        " head string, emitted long, tail string",
    )
    grouped_df = state_maps_df.groupBy(*ROW_KEY).agg(
        F.count_if(F.col("chunk") == 0).alias("copies"),
        F.sort_array(F.collect_set(F.struct("chunk", *StateMap._fields))).alias("maps"),
    )
    running_counts_df = grouped_df.drop("text_hash").mapInArrow(
        partial(_scan_texts, shared=shared),
        "doc_id long, n_bytes long, copies long, running array<long>",
    )
    n_tokens = F.element_at("running", -1)
    return running_counts_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select(
        "doc_id",
        "n_bytes",
        n_tokens.alias("n_tokens"),
        (n_tokens > limit).alias("over_limit"),
        F.col("running").alias("running_tokens"),
    )
