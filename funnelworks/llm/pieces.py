"""Distributed SentencePiece encoding and decoding. Encoding uses a max-plus parallel scan.

Long texts are split into chunks at fixed offsets, possibly mid-word, and distributed across the
cluster. Each chunk yields a transfer matrix between its boundary states. Combining a text's
matrices determines where the best path crosses each boundary, so chunks can then be backtraced
independently. Single-chunk texts have known states at both ends and are encoded without a shuffle.
"""

import json
from base64 import b64encode
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    flatten,
    from_json,
    length,
    lit,
    make_valid_utf8,
    sha2,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from funnelworks.llm.batches import slice_text_batches
from funnelworks.llm.corpus import (
    IDENTITY_COLUMNS,
    identity_columns,
    evaluate_once,
    sanitize_utf8,
)
from funnelworks.llm.lattice import Lattice, compute_boundary_states
from funnelworks.llm.piece_model import PieceModel
from funnelworks.llm.word_cache import WordCache, encode_each
from funnelworks.llm.word_paths import WordSegmenter
from funnelworks.operators.joins import salted_join
from funnelworks.runtime import materialize

CHUNK_CHARS = 1 << 14

_CHUNK_CACHE_SIZE = 32
_CHUNK_KEY_SCHEMA = "digest STRING, chunk INT"

Batches = Iterator[pa.RecordBatch]


def encode_pieces(
    docs: DataFrame, model_file: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Encode ``text``, returning ``doc_id``, ``text_hash`` and ``ids`` for each row of ``docs``.

    The ids match the SentencePiece library regardless of ``chunk_chars``, except that models
    without byte fallback emit one unknown id per character rather than per run. Ties between
    unigram paths are broken arbitrarily. Null text encodes to null and empty text to an empty
    array. Duplicate rows and null document ids are preserved, empty input returns no rows, and
    other columns are ignored.
    """
    model = PieceModel(Path(model_file).read_bytes())
    if chunk_chars < model.longest:
        raise ValueError("a chunk must be as long as the model's longest piece")
    texts = docs.select(*identity_columns(), sanitize_utf8().alias("text"))
    is_long = coalesce(length("text") > chunk_chars, lit(False))
    encoded_short = texts.where(~is_long).mapInArrow(
        lambda batches: _backtrace(model, _normalize_batches(model, batches)),
        "doc_id BIGINT, text_hash BIGINT, ids ARRAY<INT>",
    )
    long_texts = texts.where(is_long).withColumn("digest", sha2("text", 256))
    encoded_long = _encode_long_texts(
        long_texts.select("digest", "text"), model, chunk_chars
    )
    doc_keys = materialize(long_texts.drop("text"))
    return encoded_short.unionByName(
        salted_join(doc_keys, encoded_long, ["digest"]).select(*IDENTITY_COLUMNS, "ids")
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, replacing it if present.

    A null array decodes to null and an empty array to an empty string. Control ids are skipped,
    null or out-of-vocabulary ids decode as unknown, and invalid UTF-8 becomes U+FFFD. Encoding
    round-trips up to the model's normalization, which always converts U+2581 to a space.
    """
    model = PieceModel(Path(model_file).read_bytes())
    surfaces_json = json.dumps(
        [b64encode(surface).decode() for surface in model.surfaces]
    )
    surfaces = from_json(lit(surfaces_json), "array<binary>").cast("array<string>")

    def lookup_surface(piece_id: Column) -> Column:
        is_known = piece_id.between(0, len(model.surfaces) - 1)
        return surfaces[when(is_known, piece_id).otherwise(model.unknown_id)]

    text = make_valid_utf8(array_join(transform("ids", lookup_surface), ""))
    if model.adds_space:
        text = evaluate_once(
            text,
            lambda decoded: substr(decoded, 1 + decoded.startswith(" ").cast("int")),
        )
    return encoded.withColumn("text", text)


def _encode_long_texts(
    long_texts: DataFrame, model: PieceModel, chunk_chars: int
) -> DataFrame:
    """Encode each distinct text in chunks. Each group holds only one text's matrices or ids."""
    chunks = long_texts.mapInArrow(
        lambda batches: _split_into_chunks(
            model, chunk_chars, _normalize_batches(model, batches)
        ),
        f"{_CHUNK_KEY_SCHEMA}, window STRING, start INT, stop INT",
    ).dropDuplicates(["digest", "chunk"])
    matrices = chunks.mapInArrow(
        partial(_compute_transfer_matrices, model),
        f"{_CHUNK_KEY_SCHEMA}, weights ARRAY<DOUBLE>, overhangs ARRAY<INT>",
    )
    boundaries = matrices.groupBy("digest").applyInArrow(
        _resolve_chunk_boundaries, f"{_CHUNK_KEY_SCHEMA}, skip INT, extra INT"
    )
    spans = chunks.join(boundaries, ["digest", "chunk"], "left").selectExpr(
        "digest",
        "chunk",
        "substr(window, start + skip + 1, stop + extra - start - skip) AS text",
    )
    encoded_chunks = spans.mapInArrow(
        partial(_backtrace, model), f"{_CHUNK_KEY_SCHEMA}, ids ARRAY<INT>"
    )
    sorted_chunks = sort_array(collect_list(struct("chunk", "ids")))
    return (
        encoded_chunks.repartition("digest")
        .groupBy("digest")
        .agg(flatten(sorted_chunks.ids).alias("ids"))
    )


def _normalize_batches(model: PieceModel, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches, "text"):
        texts = [text and model.normalize(text) for text in batch["text"].to_pylist()]
        yield batch.drop_columns("text").append_column(
            "text", pa.array(texts, pa.string())
        )


def _split_into_chunks(
    model: PieceModel, chunk_chars: int, batches: Batches
) -> Batches:
    margin = model.longest
    for batch in batches:
        chunks = []
        for digest, text in zip(batch["digest"].to_pylist(), batch["text"].to_pylist()):
            for chunk_index, start in enumerate(range(0, len(text) or 1, chunk_chars)):
                offset = max(start - margin, 0)
                stop = min(start + chunk_chars, len(text))
                chunks.append(
                    (
                        digest,
                        chunk_index,
                        text[offset : stop + margin],
                        start - offset,
                        stop - offset,
                    )
                )
        text_type, int_type = pa.string(), pa.int32()
        fields = dict(
            digest=text_type,
            chunk=int_type,
            window=text_type,
            start=int_type,
            stop=int_type,
        )
        yield pa.record_batch(list(map(list, zip(*chunks))), schema=pa.schema(fields))


def _compute_transfer_matrices(model: PieceModel, batches: Batches) -> Batches:
    transfer = None
    for batch in slice_text_batches(batches, "window"):
        # Cache results: long runs of one character are the worst case and yield identical chunks.
        transfer = transfer or lru_cache(_CHUNK_CACHE_SIZE)(Lattice(model).transfer)
        columns = (batch[name].to_pylist() for name in ("window", "start", "stop"))
        matrices, overhangs = zip(*map(transfer, *columns))
        yield (
            batch.select(["digest", "chunk"])
            .append_column("weights", pa.array([matrix.ravel() for matrix in matrices]))
            .append_column("overhangs", pa.array(overhangs, pa.list_(pa.int32())))
        )


def _resolve_chunk_boundaries(chunks: pa.Table) -> pa.Table:
    """Compute the offsets that align each chunk of a text with the best path's piece boundaries."""
    chunks = chunks.sort_by("chunk")
    overhangs = chunks["overhangs"].to_pylist()
    matrices = [
        weights.values.to_numpy().reshape(-1, len(exit_offsets))
        for weights, exit_offsets in zip(chunks["weights"], overhangs)
    ]
    best_offsets = [
        exit_offsets[state]
        for exit_offsets, state in zip(overhangs, compute_boundary_states(matrices)[1:])
    ]
    return (
        chunks.select(["digest", "chunk"])
        .append_column("skip", pa.array([0, *best_offsets[:-1]], pa.int32()))
        .append_column("extra", pa.array(best_offsets, pa.int32()))
    )


def _backtrace(model: PieceModel, batches: Batches) -> Batches:
    encode = None
    for batch in slice_text_batches(batches, "text"):
        if encode is None:
            segmenter = WordSegmenter(model)
            encode = (
                WordCache(segmenter)
                if model.splits_at_words
                else partial(encode_each, segmenter)
            )
        ids = pc.if_else(
            batch["text"].is_valid(), encode(batch["text"].fill_null("")), None
        )
        yield batch.drop_columns("text").append_column("ids", ids)
        # Arrow's allocator would otherwise retain worker memory from old copies of the cache.
        pa.default_memory_pool().release_unused()
