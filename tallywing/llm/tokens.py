"""Encode whole documents as token IDs using a tokenizer file from the `tokenizers` library."""

from collections.abc import Iterable, Iterator
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallywing.llm.arrays import (
    as_bytes,
    blocks,
    flatten_to_bytes,
    split_words,
    with_memory_release,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHE_BYTES = 64 << 20
_BYTES_PER_CALL = 16 << 10

# Match only letters that remain letters after normalisation. Some others decompose into a letter
# and a mark, which would then merge with the trailing punctuation.
_PLAIN_WORD_PATTERN = r"\A[A-Za-zÀ-ÖØ-öø-ÿ]+\z"
_TRAILING_PUNCTUATION = ".,"

# If encoding this text word by word matches encoding it whole, the tokenizer drops whitespace,
# ignores case, and splits letters from punctuation.
_PROBE_TEXT = (
    " It's 12\tBIRDS,  isn't\r\nit ?\n\nÇa\x0bva\x0c. The End. Wrens..., e.g., Zqxj. "
)


class Encoder:
    """Text encoder that caches token IDs per word when the tokenizer allows it."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        [probe_ids] = as_bytes(self._encode_by_word(pa.array([_PROBE_TEXT])))
        self._works_by_word = probe_ids == self._encode_whole(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token IDs as one binary value, without adding special tokens."""
        if self._works_by_word:
            return self._encode_by_word(texts)
        return pa.array(map(self._encode_whole, texts.to_pylist()), pa.binary())

    def _encode_whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, TOKEN_ID_DTYPE).tobytes()

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Encode words in one tokenizer call, then split the IDs by word using token offsets."""
        line = b" ".join(as_bytes(words)).decode()
        encoding = self._tokenizer.encode(line, add_special_tokens=False)
        starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        bounds = np.searchsorted(
            starts, np.r_[0, np.cumsum(pc.utf8_length(words).to_numpy() + 1)]
        )
        buffers = (bounds * TOKEN_ID_DTYPE.itemsize).astype(np.int32), np.array(
            encoding.ids, TOKEN_ID_DTYPE
        )
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, *map(pa.py_buffer, buffers)]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs, encoding cache misses and caching them if there is room."""
        distinct = words.dictionary_encode()
        vocab_indices = pc.index_in(self._words, distinct.dictionary)
        hit_indices = vocab_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct.dictionary)), hit_indices)
        misses = pa.record_batch({"text": distinct.dictionary.take(miss_indices)})
        encoded = [
            self._encode_new(block["text"])
            for block in blocks([misses], "text", _BYTES_PER_CALL)
        ]
        ids = pa.concat_arrays([self._ids.filter(vocab_indices.is_valid()), *encoded])
        if encoded and self._words.nbytes + self._ids.nbytes < _CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, misses["text"]])
            self._ids = pa.concat_arrays([self._ids, *encoded])
        positions = np.empty(len(ids), np.int32)
        positions[np.r_[hit_indices, miss_indices]] = np.arange(len(ids))
        return ids.take(positions[distinct.indices.to_numpy()])

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        """Encode texts word by word.

        Plain words are lowercased and looked up separately from their trailing punctuation.
        """
        words = split_words(texts.cast(pa.string()))
        stems = pc.ascii_rtrim(words.vocabulary, _TRAILING_PUNCTUATION)
        is_plain = pc.match_substring_regex(stems, _PLAIN_WORD_PATTERN)
        stems = pc.if_else(is_plain, pc.ascii_lower(stems), words.vocabulary)
        # Split the word buffer after each stem so the odd entries hold the trailing punctuation.
        data, offsets = flatten_to_bytes(words.vocabulary)
        bounds = np.sort(np.r_[offsets, offsets[:-1] + pc.binary_length(stems)]).astype(
            np.int32
        )
        parts = pa.StringArray.from_buffers(
            2 * len(stems), *map(pa.py_buffer, (bounds, data))
        )
        ids = self._look_up(
            pa.concat_arrays([stems, parts.take(np.arange(1, len(parts), 2))])
        )
        ids = pc.binary_join_element_wise(ids[: len(stems)], ids[len(stems) :], b"")
        ids_by_text = pa.ListArray.from_arrays(
            np.r_[0, np.cumsum(words.counts)], ids.take(words.codes)
        )
        return pc.binary_join(ids_by_text, b"")


def _compress_ids(ids: bytes, compressor: zstandard.ZstdCompressor) -> bytes:
    """Byte-shuffle and compress token IDs, which makes them smaller than the source text."""
    byte_planes = np.frombuffer(ids, np.uint8).reshape(-1, TOKEN_ID_DTYPE.itemsize).T
    return compressor.compress(byte_planes.tobytes())


def decompress_ids(compressed: pa.Array) -> np.ndarray:
    """Decompress and concatenate the token IDs of multiple documents."""
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = [
        np.frombuffer(decompress(value), np.uint8).reshape(TOKEN_ID_DTYPE.itemsize, -1)
        for value in as_bytes(compressed)
    ]
    return np.stack(np.hstack(byte_planes), axis=1).view(TOKEN_ID_DTYPE).ravel()


def tokenize(docs: DataFrame, tokenizer_path: str, eos_id: int) -> DataFrame:
    """Replace `text`, which must be non-null, with `doc_tokens` and `compressed_ids`.

    Each document's token IDs end with `eos_id`; use `decompress_ids` to read them. The tokenizer
    file is read on the driver, so executors do not need a copy.
    """
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    definition = Path(tokenizer_path).read_text("utf-8")
    worker_state = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    eos_bytes = np.array([eos_id], TOKEN_ID_DTYPE).tobytes()

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = Encoder(worker_state.value["definition"])
        encoder = worker_state.value["encoder"]
        compressor = zstandard.ZstdCompressor(level=1)
        for block in blocks(batches):
            encoded_docs = [
                ids + eos_bytes for ids in as_bytes(encoder.encode(block["text"]))
            ]
            token_counts = pa.array(
                [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in encoded_docs]
            )
            compressed = pa.array(
                [_compress_ids(ids, compressor) for ids in encoded_docs]
            )
            output_batch = block.drop_columns("text").append_column(
                "doc_tokens", token_counts
            )
            yield output_batch.append_column("compressed_ids", compressed)

    schema = (
        f"{docs.drop('text').schema.toDDL()}, doc_tokens long, compressed_ids binary"
    )
    return docs.mapInArrow(with_memory_release(encode_partition), schema)
