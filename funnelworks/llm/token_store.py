"""Binary storage for a corpus as a single token id stream, readable by document or by position.

Each task writes one file of :mod:`~funnelworks.llm.dac` blocks for a range of document ids. The
Parquet table ``index``, written last, records each block's file offset and stream position.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from funnelworks.llm.batches import (
    unflatten_lists,
    sizes_to_offsets,
    flatten_lists,
    runs,
    slice_text_batches,
    flatten_utf8,
)
from funnelworks.llm.corpus import text_or_empty
from funnelworks.llm.dac import BlockReader, encode_block
from funnelworks.llm.task_files import claim_folder, create_file, qualify_uri, open_file
from funnelworks.llm.word_cache import WordCache, encode_each, join_into_phrases
from funnelworks.runtime import materialize
from funnelworks.sources.files import STRICT_READ_OPTIONS

BLOCK_TOKENS = 1 << 21

# Common characters that byte-level pre-tokenization always splits from a preceding letter or digit.
_PUNCTUATION = frozenset('.,;:!?)"\n')

Batches = Iterator[pa.RecordBatch]


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    match_special_tokens: bool = True,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each ``text`` without truncation, append ``end_id`` and write in ``doc_id`` order.

    ``folder`` must be new or empty. The tokenizer adds no special tokens, and if
    ``match_special_tokens`` is false, special token strings in the input are encoded as plain text.
    A null or empty text produces only ``end_id``, and a text exceeding ``block_tokens`` gets an
    oversized block. Null ids sort first, rows with the same id are sorted by text, and duplicates
    are preserved. Empty input produces an empty store, and other columns are ignored.
    """
    if not 0 <= end_id < 1 << 31:
        raise ValueError("the end id must be from 0 to 2**31 - 1")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    folder = claim_folder(docs.sparkSession, folder)

    def write_partition(batches: Batches) -> Batches:
        encode = _get_encoder(definition, match_special_tokens)
        return _write_token_file(
            folder, _tokenize_blocks(batches, encode, end_id, block_tokens)
        )

    blocks = materialize(
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            write_partition, "file STRING, offset BIGINT, start BIGINT, n_tokens BIGINT"
        )
    )
    # The unpartitioned window is safe: it has only one row per task that wrote a file.
    file_start = F.sum("size").over(Window.orderBy("file")) - col("size")
    file_sizes = blocks.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    joined = blocks.join(file_sizes.select("file", file_start.alias("earlier")), "file")
    index = joined.selectExpr("file", "offset", "earlier + start AS start", "n_tokens")
    index.write.parquet(f"{folder}/index")


def read_tokens(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Return each stored document's ``doc_id``, ``start`` position in the stream and token ``ids``.

    ``ids`` is an array, or a binary of little-endian unsigned 32-bit integers if ``packed`` is set.
    """
    blocks = _read_index(spark, folder)
    num_partitions = max(blocks.select("file").distinct().count(), 1)
    return blocks.repartition(num_partitions, "file", "offset").mapInArrow(
        partial(_read_documents, qualify_uri(spark, folder), packed),
        f"doc_id BIGINT, start BIGINT, ids {'BINARY' if packed else 'ARRAY<INT>'}",
    )


def read_tokens_at(positions: DataFrame, folder: str) -> DataFrame:
    """Look up the ``token_id`` at each distinct stream ``position``, reading a few bytes for each.

    Null and out-of-range positions are dropped.
    """
    spark = positions.sparkSession
    range_bins = (
        f"sequence(start DIV {BLOCK_TOKENS}, (start + n_tokens - 1) DIV {BLOCK_TOKENS})"
    )
    blocks = _read_index(spark, folder).selectExpr(
        "*", f"explode({range_bins}) AS stretch"
    )
    distinct_positions = positions.selectExpr("bigint(position) AS position").distinct()
    read_partition = partial(_read_positions, qualify_uri(spark, folder))
    return (
        distinct_positions.selectExpr(
            "position", f"position DIV {BLOCK_TOKENS} AS stretch"
        )
        .join(blocks, "stretch")
        .where("position >= start AND position < start + n_tokens")
        .sortWithinPartitions("position")
        .mapInArrow(read_partition, "position BIGINT, token_id INT")
    )


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.options(**STRICT_READ_OPTIONS).parquet(f"{folder}/index")


@lru_cache(maxsize=1)
def _get_encoder(
    definition: str, match_special_tokens: bool
) -> Callable[[pa.Array], pa.ListArray]:
    """Return the encoder, cached per worker so that later tasks reuse its word cache."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = not match_special_tokens

    def encode(texts: list[str]) -> list[list[int]]:
        return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    pre_tokenizer = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    splits_on_word_boundaries = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and not any(
            token.rstrip or token.single_word or " " in token.content for token in added
        )
    )
    if not splits_on_word_boundaries:
        return partial(encode_each, encode)
    punctuation = _PUNCTUATION.difference(*(token.content for token in added))
    return WordCache(_build_word_encoder(tokenizer), punctuation)


def _build_word_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], pa.ListArray]:
    """Build a batch word encoder that recovers word boundaries from token byte lengths."""
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        token_lengths[token_id] = len(token.content.encode())

    def encode(words: list[str]) -> pa.ListArray:
        data, word_offsets = flatten_utf8(pa.array(words, pa.string()))
        encoded = tokenizer.encode_batch_fast(
            join_into_phrases(data, word_offsets), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(phrase.ids for phrase in encoded), np.int32
        )
        return unflatten_lists(
            ids, sizes_to_offsets(token_lengths[ids]).searchsorted(word_offsets)
        )

    return encode


def _tokenize_blocks(
    batches: Batches, encode: Callable, end_id: int, block_tokens: int
) -> Batches:
    """Tokenize documents and yield them in block-sized batches."""
    pending = []
    for batch in slice_text_batches(batches, "text"):
        tokens, offsets = flatten_lists(encode(batch["text"]))
        ids = unflatten_lists(
            np.insert(tokens, offsets[1:], end_id),
            sizes_to_offsets(np.diff(offsets) + 1),
        )
        rows = pa.concat_batches(
            [*pending, batch.select(["doc_id"]).append_column("ids", ids)]
        )
        *full_slices, remainder = runs(
            rows["ids"].value_lengths().to_numpy(), block_tokens
        )
        yield from (rows[block_slice] for block_slice in full_slices)
        pending = [rows[remainder]]
    yield from pending


def _write_token_file(folder: str, blocks: Batches) -> Batches:
    if (first_block := next(blocks, None)) is None:
        return
    name = f"part-{TaskContext.get().partitionId():09d}.dac"
    entries = []
    start = 0
    with create_file(f"{folder}/{name}") as file:
        for block in chain([first_block], blocks):
            tokens, offsets = flatten_lists(block["ids"])
            entries.append(
                dict(file=name, offset=file.tell(), start=start, n_tokens=len(tokens))
            )
            file.write(encode_block(block["doc_id"], tokens, offsets))
            start += len(tokens)
    yield pa.RecordBatch.from_pylist(entries)


def _iter_open_blocks(
    folder: str, batches: Batches
) -> Iterator[tuple[BlockReader, list[dict]]]:
    """Group consecutive rows by block and yield an open block reader with each group."""
    for batch in batches:
        for (name, offset), rows in groupby(
            batch.to_pylist(), lambda r: (r["file"], r["offset"])
        ):
            with open_file(f"{folder}/{name}") as file:
                yield BlockReader(file.read_at, offset), list(rows)


def _read_documents(folder: str, packed: bool, batches: Batches) -> Batches:
    for block, (entry,) in _iter_open_blocks(folder, batches):
        (doc_ids, offsets), tokens = block.documents(), block.tokens(0, block.size)
        if packed:
            ids = pa.array(
                [doc.tobytes() for doc in np.split(tokens, offsets[1:-1])], pa.binary()
            )
        else:
            ids = unflatten_lists(tokens.view("<i4"), offsets)
        yield pa.record_batch(
            dict(doc_id=doc_ids, start=entry["start"] + offsets[:-1], ids=ids)
        )


def _read_positions(folder: str, batches: Batches) -> Batches:
    for block, rows in _iter_open_blocks(folder, batches):
        token_indices = (row["position"] - row["start"] for row in rows)
        tokens = np.concatenate([block.tokens(i, i + 1) for i in token_indices]).view(
            "<i4"
        )
        yield pa.record_batch(
            dict(position=[row["position"] for row in rows], token_id=tokens)
        )
