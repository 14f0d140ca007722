"""Exact per-document text statistics for the quality rules and the quality classifier."""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallywing.llm.arrays import (
    as_bytes,
    blocks,
    dense_ids,
    flatten_to_bytes,
    split_words,
    with_memory_release,
)

COUNTS = {
    "n_words": "words, split at ASCII white space",
    "n_distinct_words": "different words",
    "n_doubled_words": "words equal to the word before",
    "n_repeat_words": "words in a window of three words that the text has twice or more",
    "word_chars": "code points in words",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_closed_lines": "lines that end in a full stop, a question or exclamation mark or a quote",
    "n_symbols": "characters of #*$%&|<>",
    "n_capitals": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_stops": "full stops, commas, colons and semicolons",
    "n_marks": "question and exclamation marks",
}

_CHARACTER_CLASSES = {
    "n_spaces": string.whitespace,
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".,:;",
    "n_marks": "?!",
}
_TERMINAL_PUNCTUATION = (b".", b"?", b"!", b'"')
_REPEAT_WINDOW = 3
_BLOCK_BYTES = 1 << 20


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_to_bytes(texts)
    bin_indices = np.repeat(np.arange(len(texts)) * 256, np.diff(offsets)) + data
    byte_counts = np.bincount(bin_indices, minlength=len(texts) * 256).reshape(-1, 256)
    counts = {
        name: byte_counts[:, list(chars.encode())].sum(axis=1)
        for name, chars in _CHARACTER_CLASSES.items()
    }
    return counts | {
        "word_chars": pc.utf8_length(texts).to_numpy() - counts["n_spaces"]
    }


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.bincount(words.rows[mask], minlength=len(texts))

    # Word IDs are assigned in order of first appearance and are never shared between texts.
    word_ids = dense_ids(words.rows << 32 | words.codes)
    is_first_occurrence = np.diff(np.maximum.accumulate(word_ids), prepend=-1) > 0
    last_offset = _REPEAT_WINDOW - 1
    starts = np.flatnonzero(words.rows[last_offset:] == words.rows[:-last_offset])
    ngram_ids = word_ids[starts]
    for offset in range(1, _REPEAT_WINDOW):
        ngram_ids = dense_ids(ngram_ids << 32 | word_ids[starts + offset])
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    in_repeated_ngram = np.zeros(len(word_ids), bool)
    in_repeated_ngram[repeat_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return {
        "n_words": words.counts,
        "n_distinct_words": count_per_text(is_first_occurrence),
        "n_doubled_words": count_per_text(np.diff(word_ids, prepend=-1) == 0),
        "n_repeat_words": count_per_text(in_repeated_ngram),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    def count_lines(text: bytes) -> tuple[int, int, int]:
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        num_punctuated = sum(
            line.rstrip().endswith(_TERMINAL_PUNCTUATION) for line in lines
        )
        return len(lines), len(lines) - len(set(lines)), num_punctuated

    counts = np.array([count_lines(text) for text in as_bytes(texts)]).T
    return dict(zip(("n_lines", "n_dup_lines", "n_closed_lines"), counts))


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Replace `text`, which must be non-null, with the `COUNTS` columns (all 0 for empty text)."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, max_bytes=_BLOCK_BYTES):
            texts = block["text"]
            passthrough = block.drop_columns("text")
            counts = (
                _character_counts(texts) | _word_counts(texts) | _line_counts(texts)
            )
            columns = [*passthrough.columns, *[counts[name] for name in COUNTS]]
            yield pa.record_batch(columns, [*passthrough.column_names, *COUNTS])

    fields = [docs.drop("text").schema.toDDL(), *[f"{name} long" for name in COUNTS]]
    return docs.mapInArrow(with_memory_release(count_partition), ", ".join(fields))
