"""Remove passages duplicated from earlier documents using Aho-Corasick matching.

Hashing identifies candidate passages. The automata are sharded with the documents: each block is
scanned only against its own candidates, so the cost scales with corpus size rather than with
shards times documents. Words are removed only on an exact text match, so hash collisions cannot
cause false removals.
"""

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, struct

from tallywing.llm.arrays import as_bytes, blocks, with_memory_release
from tallywing.llm.corpus import documents, join_by_document
from tallywing.llm.recurring_passages import find_recurring_passages
from tallywing.storage import Scratch, materialize

# An automaton uses about 70 bytes of memory per byte of passage text.
AUTOMATON_BYTES = 1 << 19

_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, kept_text string, "
    "removed array<struct<start:long,end:long>>"
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _pad_with_spaces(words: bytes) -> str:
    """Decode one character per byte and pad with spaces so that only whole words match."""
    return f" {words.decode('latin-1')} "


def _build_automata(
    passages: pa.StructArray, max_bytes: int
) -> Iterator[ahocorasick.Automaton]:
    """Yield automata that map each passage to its earliest known origin ID and its word count."""
    table = pa.Table.from_struct_array(passages)
    deduplicated = table.group_by("passage", use_threads=False).aggregate(
        [("origin_id", "min")]
    )
    for shard in blocks(deduplicated.to_batches(), "passage", max_bytes):
        automaton = ahocorasick.Automaton()
        for passage, origin in zip(
            as_bytes(shard["passage"]), shard["origin_id_min"].to_pylist()
        ):
            automaton.add_word(
                _pad_with_spaces(passage), (origin, passage.count(b" ") + 1)
            )
        automaton.make_automaton()
        yield automaton


class _Document:
    """A document's whitespace-normalised text and the passages matched in it so far."""

    def __init__(self, doc_id: int, text: bytes):
        words = text.split()
        self.doc_id = doc_id
        self.n_words = len(words)
        self._text = b" ".join(words)
        self._words_ending_at: dict[int, int] = {}

    def search(self, automaton: ahocorasick.Automaton) -> None:
        for end, (origin, num_words) in automaton.iter(_pad_with_spaces(self._text)):
            if origin < self.doc_id and num_words > self._words_ending_at.get(end, 0):
                self._words_ending_at[end] = num_words

    def cut(self) -> tuple[bytes, list[tuple[int, int]]]:
        """Return the deduplicated text and the removed word spans."""
        if not self._words_ending_at:
            return self._text, []
        offsets = np.flatnonzero(
            np.frombuffer(b" %b " % self._text, np.uint8) == ord(" ")
        )
        ends = np.searchsorted(offsets, list(self._words_ending_at))
        starts = ends - list(self._words_ending_at.values())
        num_starts, num_ends = (
            np.bincount(pos, minlength=len(offsets)) for pos in (starts, ends)
        )
        bounds = np.flatnonzero(
            np.diff(np.cumsum(num_starts - num_ends) > 0, prepend=False)
        )
        retained_spans = np.r_[0, bounds, self.n_words].reshape(-1, 2)
        parts = [
            self._text[offsets[start] : offsets[end] - 1]
            for start, end in retained_spans
            if start < end
        ]
        return b" ".join(parts), list(zip(bounds[::2].tolist(), bounds[1::2].tolist()))


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, automaton_bytes: int = AUTOMATON_BYTES
) -> DataFrame:
    """Remove passages that also occur in an earlier document.

    Returns one row per document with `doc_id`, `n_words`, `n_removed`, `kept_text` and `removed`.

    A word is removed if it is part of `window` consecutive words that also occur in the input text
    of a document with a smaller `doc_id`. Words are split on ASCII whitespace and compared exactly.
    `kept_text` joins the remaining words with single spaces. `removed` lists the removed word
    spans as `start` and exclusive `end`. Repeats within a single document are preserved, as are
    documents whose text is null, empty or shorter than one window.
    """

    def dedup(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            block_docs = list(
                map(_Document, block["doc_id"].to_pylist(), as_bytes(block["text"]))
            )
            for automaton in _build_automata(
                block["passages"].flatten(), automaton_bytes
            ):
                for doc in block_docs:
                    doc.search(automaton)
            deduplicated_texts, removed = zip(*[doc.cut() for doc in block_docs])
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_words": [doc.n_words for doc in block_docs],
                    "n_removed": [
                        sum(end - start for start, end in spans) for spans in removed
                    ],
                    "kept_text": pa.array(deduplicated_texts, pa.binary()).view(
                        pa.string()
                    ),
                    "removed": pa.array(removed, _SPANS_TYPE),
                }
            )

    docs = documents(docs)
    with Scratch(docs.sparkSession) as scratch:
        passages = find_recurring_passages(docs, window, scratch).groupBy("doc_id")
        passage_set = collect_set(struct("origin_id", "passage")).alias("passages")
        passages = materialize(passages.agg(passage_set))
    return join_by_document(docs, passages).mapInArrow(
        with_memory_release(dedup), _RESULT_SCHEMA
    )
