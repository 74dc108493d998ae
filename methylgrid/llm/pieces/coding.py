"""SentencePiece encoding (unigram Viterbi search) and decoding. Neither requires a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylgrid.llm.arrays import (
    split_batches_by_bytes,
    lengths_to_offsets,
    split_by_size,
    flatten_bytes,
    to_list_array,
    unflatten_bytes,
    segment_sums,
)
from methylgrid.llm.inputs import select_id_and_text
from methylgrid.llm.pieces.lattice import best_pieces
from methylgrid.llm.pieces.vocabulary import Vocabulary

_SPACE_BYTE = ord(" ")
_SLICE_IDS = 1 << 20
_ENCODED_SCHEMA = (
    "doc_id long, ids array<int>, n_tokens long, n_byte_tokens long, text_crc32 long"
)


def encode_pieces(
    docs: DataFrame, vocabulary: Vocabulary, verify: bool = False
) -> DataFrame:
    """Encode each row into ``doc_id``, ``ids``, ``n_tokens``, ``n_byte_tokens`` and ``text_crc32``.

    The ids are the most probable segmentation of the text with a space prepended. Out-of-vocabulary
    characters fall back to their UTF-8 bytes, so encoding is lossless; consumers can confirm this
    with the text checksum. With ``verify``, the ids are decoded in the same task and a
    ``round_trip`` column is added, which is true where the result matches the input.

    Null or empty texts have no ids, and long texts are not truncated. Ties are broken in favour of
    the segmentation with the longer final piece. Rows with null ids and duplicate rows are all
    encoded, empty input returns no rows, and extra columns are ignored.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_byte_token = np.isin(np.arange(len(vocabulary.scores)), vocabulary.byte_ids)
        for batch in split_batches_by_bytes(batches):
            ids, offsets = _encode(vocabulary, batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "ids": to_list_array(ids, offsets),
                "n_tokens": np.diff(offsets),
                "n_byte_tokens": segment_sums(is_byte_token[ids], offsets),
                "text_crc32": batch["text_crc32"],
            }
            if verify:
                decoded = _decode(vocabulary, columns["ids"], columns["n_tokens"])
                columns["round_trip"] = pc.equal(decoded, batch["text"])
            yield pa.record_batch(columns)

    texts_df = select_id_and_text(docs).withColumn("text_crc32", F.crc32("text"))
    return texts_df.mapInArrow(
        encode_batches,
        f"{_ENCODED_SCHEMA}, round_trip boolean" if verify else _ENCODED_SCHEMA,
    )


def decode_pieces(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing column of that name.

    Whitespace markers become spaces, and the leading space added by encoding is removed. Control
    pieces are dropped. Null or out-of-range ids decode to the unknown piece, and invalid UTF-8 to
    replacement characters. A null or empty list decodes to the empty string.
    """

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        slices = split_by_size(lengths, _SLICE_IDS)
        return pa.concat_arrays(
            [_decode(vocabulary, ids[rows], lengths[rows]) for rows in slices]
        )

    return encoded_df.withColumn("text", decode("ids"))


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened ids and per-text offsets. Each distinct word is segmented only once."""
    data, offsets = flatten_bytes(texts)
    is_non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_non_empty], _SPACE_BYTE)
    offsets = offsets + lengths_to_offsets(is_non_empty)

    is_word_start = np.zeros(len(data) + 1, bool)
    if vocabulary.splits_at_spaces:
        is_space = data == _SPACE_BYTE
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)

    words = unflatten_bytes(data, word_offsets).dictionary_encode()
    pieces = best_pieces(vocabulary, words.dictionary).take(words.indices)
    id_offsets = pieces.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
    return pieces.values.to_numpy(), id_offsets.astype(np.int64)


def _decode(vocabulary: Vocabulary, ids: pa.ListArray, lengths: np.ndarray) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    flat_ids = np.where(
        (flat_ids >= 0) & (flat_ids < len(vocabulary.scores)),
        flat_ids,
        vocabulary.unknown_id,
    )
    surfaces = to_list_array(
        vocabulary.surfaces.take(flat_ids), lengths_to_offsets(lengths)
    )
    raw_texts = pc.binary_join(surfaces, b"").to_pylist()
    return pa.array(
        [raw_text.removeprefix(b" ").decode(errors="replace") for raw_text in raw_texts]
    )
