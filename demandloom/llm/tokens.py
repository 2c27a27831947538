"""Tokenize documents and split the token ids into pieces that each fit a training sequence."""

from collections.abc import Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from demandloom.llm.batches import (
    iter_byte_slices,
    build_list_array,
    concat_ranges,
    split_batches_by_bytes,
)
from demandloom.llm.documents import text_column

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_ENCODE_BYTES = 200_000
_MAX_CACHE_BYTES = 64_000_000
_WORDS_PER_CALL = 200
_SEPARATOR = "~"
_PROBE_TEXT = "It's  a\tprobe,\n\n12 Äpfel ~ (twice) \r\n"


class _CachingEncoder:
    """Produces the same ids as the tokenizer, caching them per word if it ignores whitespace."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.separator, text_ids, *word_ids = self._each(
            [_SEPARATOR, _PROBE_TEXT, *_PROBE_TEXT.split()]
        )
        self.by_word = len(self.separator) == 1 and text_ids == sum(word_ids, [])
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self.by_word:
            chunks = (
                texts[rows].to_pylist()
                for rows in iter_byte_slices(texts, _ENCODE_BYTES)
            )
            return pa.concat_arrays(
                [pa.array(self._each(chunk), _TOKEN_IDS_TYPE) for chunk in chunks]
            )
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.values.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), pa.array([], _TOKEN_IDS_TYPE)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        if self.words.nbytes + self.ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        word_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0).cast(pa.string())
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        new_ids = map(self._together, batched(new_words.to_pylist(), _WORDS_PER_CALL))
        self.words, self.ids = map(
            pa.concat_arrays, ([self.words, new_words], [self.ids, *new_ids])
        )
        return self.ids.take(cache_indices)

    def _together(self, words: tuple[str, ...]) -> pa.ListArray:
        """Encode the words as one string, which is twice as fast, and split on the separator id."""
        ids = np.array(self._each([f" {_SEPARATOR} ".join(words)])[0], np.uint32)
        split_points = np.flatnonzero(ids == self.separator[0])
        if len(split_points) != len(words) - 1:
            return pa.array(self._each(list(words)), _TOKEN_IDS_TYPE)
        return build_list_array(
            np.delete(ids, split_points),
            np.diff(split_points, prepend=-1, append=len(ids)) - 1,
        )

    def _each(self, texts: list[str]) -> list[list[int]]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, max_tokens: int = 4096, eos_id: int = 1
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split the ids into pieces of `max_tokens`.

    Returns one row per piece with `doc_id`, the zero-based `piece` index, `start` (the token offset
    in the document), `length`, and `ids` packed as little-endian uint32. Only a document's last
    piece can be shorter than `max_tokens`.

    Null or empty text produces one piece containing only `eos_id`. Every row is tokenized
    independently, including duplicates and rows with null ids, and long texts are not truncated.
    Other columns are ignored, and empty input returns an empty result.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers retain broadcast values, so later tasks on a worker reuse its word cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = _CachingEncoder(
                broadcast_state.value["definition"]
            )
        encoder = broadcast_state.value["encoder"]
        for batch in split_batches_by_bytes(batches, "text"):
            yield _build_piece_batch(
                batch["doc_id"], encoder.encode(batch["text"]), max_tokens, eos_id
            )

    texts_df = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.make_valid_utf8(text_column()).alias("text"),
    )
    return texts_df.mapInArrow(tokenize_batches, PIECE_SCHEMA)


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: pa.ListArray, max_tokens: int, eos_id: int
) -> pa.RecordBatch:
    offsets = token_ids.offsets.to_numpy().astype(np.int64)
    flat_ids = np.insert(token_ids.values.to_numpy(), offsets[1:], eos_id).astype(
        "<u4", copy=False
    )
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    start = piece * max_tokens
    length = np.minimum(doc_lengths[doc_indices] - start, max_tokens)
    payload = [
        piece_ids.tobytes() for piece_ids in np.split(flat_ids, np.cumsum(length)[:-1])
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece.astype(np.int32),
            "start": start,
            "length": length,
            "ids": pa.array(payload, pa.binary()),
        }
    )
