"""Exact deduplication that compares full byte strings using Patricia tries.

A map-side combine limits skew: a text that makes up a third of the corpus is shuffled a few
times per task instead of once per row. Texts are then repartitioned by length and content hash,
and each partition builds a trie whose terminal nodes store the ID to keep for each text.

A trie that exceeds its memory budget spills whole subtrees to the shared scratch directory.
Identical texts share a subtree, so the groups left in memory are final. Spilled entries are
redistributed into smaller partitions for another pass.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from hashlib import sha256
from itertools import batched

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolake.llm.frames import (
    null_to_empty,
    restore_columns,
    stash_columns,
    iter_slices,
)
from immolake.llm.radix_trie import RadixTrie, Terminal
from immolake.operators.joins import lookup
from immolake.sources.scratch import materialize

# Partially aggregated groups carry the full text; finalized groups carry only its digest.
_GROUP_DDL = "text binary, digest binary, owner long, copies long"
_GROUP_ARROW_SCHEMA = pa.schema(
    {
        "text": pa.binary(),
        "digest": pa.binary(),
        "owner": pa.int64(),
        "copies": pa.int64(),
    }
)

# Each trie key is prefixed with a hash of this length to balance the root's subtrees.
_HASH_BYTES = 8
_BATCH_ROWS = 1024


def mark_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    key: str = "doc_id",
    text: str = "text",
    trie_bytes: int = 48 << 20,
) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every row.

    Among rows with identical text, the one with the ``"smallest"`` or ``"largest"`` integer key is
    marked as kept. Each task's trie is limited to about ``trie_bytes``, or a single text if that is
    larger; the limit does not affect results. Rows join to groups on the text's SHA-256 digest.

    Null text is treated as empty. A null key is kept only if its group has no non-null key.
    Duplicate rows all count toward ``group_size`` and share the same ``kept`` value. Empty input
    produces empty output.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")

    def apply_keep_order(value: Column) -> Column:
        """Map keys so the one to keep sorts first. Applying it twice restores the original."""
        return value if keep == "smallest" else F.bitwise_not(value)

    df = stash_columns(
        docs, id=F.col(key).cast("long"), text=null_to_empty(text).cast("binary")
    )
    entries = df.select(
        "text", apply_keep_order(F.col("id")).alias("owner"), F.lit(1).alias("copies")
    )
    duplicate_groups = _find_duplicate_texts(entries, trie_bytes)

    df = df.withColumn("digest", F.unhex(F.sha2("text", 256))).drop("text")
    df = lookup(df, duplicate_groups, ["digest"], spread_by="id")
    keep_id = F.coalesce(apply_keep_order(F.col("owner")), "id")
    return restore_columns(
        df,
        docs,
        keep_id=keep_id,
        group_size=F.coalesce("copies", F.lit(1)),
        kept=keep_id.eqNullSafe(F.col("id")),
        text_sha256=F.lower(F.hex("digest")),
    )


def _find_duplicate_texts(entries: DataFrame, trie_bytes: int) -> DataFrame:
    """Return ``digest``, ``owner`` and ``copies`` for each text that occurs more than once."""
    entries = entries.mapInArrow(
        partial(_combine_duplicates, trie_bytes=trie_bytes), _GROUP_DDL
    )
    finalized_dfs, repartition_args = [], []
    while True:
        seed = len(finalized_dfs)
        partitioned_df = entries.repartition(
            *repartition_args, F.length("text"), F.xxhash64(F.lit(seed), "text")
        )
        reduce_partition = partial(_reduce_duplicates, trie_bytes=trie_bytes, seed=seed)
        groups = materialize(partitioned_df.mapInArrow(reduce_partition, _GROUP_DDL))
        finalized_dfs.append(groups.filter("text IS NULL").drop("text"))
        entries = groups.filter("text IS NOT NULL")
        spilled_count, spilled_bytes = entries.agg(
            F.count("*"), F.sum(F.length("text"))
        ).first()
        if not spilled_count:
            return reduce(DataFrame.union, finalized_dfs)
        repartition_args = [
            min(
                spilled_count,
                2 * RadixTrie.bytes_for(spilled_count, spilled_bytes) // trie_bytes + 1,
            )
        ]


def _iter_hash_prefixed_entries(
    batches: Iterable[pa.RecordBatch], seed: int
) -> Iterator[Terminal]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            columns = (
                batch[name][row_slice].to_pylist()
                for name in ("text", "owner", "copies")
            )
            for text, owner, copies in zip(*columns):
                yield xxhash.xxh3_64_digest(text, seed) + text, owner, copies


def _to_partial_group_batches(
    terminals: Iterable[Terminal],
) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        (key[_HASH_BYTES:], None, owner, copies) for key, owner, copies in terminals
    )


def _to_record_batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    for batch_rows in batched(rows, _BATCH_ROWS):
        yield pa.record_batch(list(zip(*batch_rows)), schema=_GROUP_ARROW_SCHEMA)


def _combine_duplicates(
    batches: Iterable[pa.RecordBatch], trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate duplicates before the shuffle, flushing the trie when it exceeds its budget."""
    trie = RadixTrie()
    for entry in _iter_hash_prefixed_entries(batches, seed=0):
        trie.insert(*entry)
        if trie.bytes > trie_bytes:
            yield from _to_partial_group_batches(trie.terminals())
            trie = RadixTrie()
    yield from _to_partial_group_batches(trie.terminals())


def _reduce_duplicates(
    batches: Iterable[pa.RecordBatch], trie_bytes: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Finalize duplicate groups after the shuffle, spilling subtrees that do not fit in memory."""
    trie, spilled_prefixes = RadixTrie(), set()

    def insert_and_spill() -> Iterator[Terminal]:
        for key, owner, copies in _iter_hash_prefixed_entries(batches, seed):
            if key[0] in spilled_prefixes:
                yield key, owner, copies
                continue
            trie.insert(key, owner, copies)
            while trie.bytes > trie_bytes and trie.strings > 1:
                first_byte, terminals = trie.pop_largest_subtree()
                spilled_prefixes.add(first_byte)
                yield from terminals

    yield from _to_partial_group_batches(insert_and_spill())
    yield from _to_record_batches(
        (None, sha256(key[_HASH_BYTES:]).digest(), owner, copies)
        for key, owner, copies in trie.terminals()
        if copies > 1
    )
