"""Test line deduplication against a brute-force pairwise edit distance comparison."""

import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywing.llm.edit_distance import within_edits
from tallywing.llm.line_dedup import deduplicate_lines
from tallywing.llm.queries import deduplicated_lines
from tests.llm.support import (
    index_by_doc_id,
    corpus,
    edit_distance,
    find_connected_components,
    read_document_texts,
)

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"


@settings(max_examples=3000, deadline=None, database=None)
@given(st.text("ab😀", max_size=12), st.text("ab😀", max_size=12), st.integers(0, 6))
def test_banded_edit_distance_matches_full_matrix(left, right, max_edits):
    assert within_edits(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


def deduplicate_lines_reference(texts, max_edits=3, min_chars=20):
    lines = {
        line.strip(WHITESPACE_CHARS)
        for text in texts.values()
        for line in text.split("\n")
    }
    pairs = combinations([line for line in lines if len(line) >= min_chars], 2)
    components = find_connected_components(
        lines, [pair for pair in pairs if within_edits(*pair, max_edits)]
    )
    first_occurrences, rows = {}, {}
    for doc_id, text in texts.items():
        kept_lines, removed_refs, n_nonblank = [], [], 0
        for line_number, line in enumerate(text.split("\n")):
            first_position = position = (doc_id, line_number)
            if stripped := line.strip(WHITESPACE_CHARS):
                first_position = first_occurrences.setdefault(
                    components[stripped], position
                )
                n_nonblank = n_nonblank + 1
            if first_position == position:
                kept_lines.append(line)
            else:
                removed_refs.append(
                    f"{line_number}:{first_position[0]}:{first_position[1]}"
                )
        rows[doc_id] = {
            "doc_id": doc_id,
            "kept_text": "\n".join(kept_lines),
            "n_lines": n_nonblank,
        }
        rows[doc_id] |= {
            "n_removed": len(removed_refs),
            "removed": ",".join(removed_refs),
        }
    return rows


def test_lines_match_brute_force(result_of, folder):
    assert index_by_doc_id(
        result_of(deduplicated_lines, folder)
    ) == deduplicate_lines_reference(read_document_texts(folder))


@pytest.mark.parametrize(("max_edits", "min_chars"), [(3, 20), (1, 2), (4, 12)])
def test_finds_all_near_duplicates_regardless_of_edit_position(
    spark, max_edits, min_chars
):
    rng = random.Random(max_edits)
    lines = ["".join(rng.choices("abcdé😀", k=rng.randrange(8, 40))) for _ in range(60)]
    lines += [
        f"a template shared by many {rng.getrandbits(24):06x}" for _ in range(150)
    ]
    for _ in range(600):
        chars = list(rng.choice(lines))
        for _ in range(rng.randrange(max_edits + 3)):
            i = rng.randrange(len(chars) + 1)
            chars[i : i + rng.randrange(2)] = rng.choices("abx😀", k=rng.randrange(2))
        lines.append("".join(chars))
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 5]) for i in range(0, len(lines), 5)]
    result_df = deduplicate_lines(
        corpus(spark, texts, 7), max_edits, min_chars, tile_weight=32
    )
    expected = deduplicate_lines_reference(dict(enumerate(texts)), max_edits, min_chars)
    assert dict(result_df.select("doc_id", "kept_text").collect()) == {
        doc_id: row["kept_text"] for doc_id, row in expected.items()
    }
