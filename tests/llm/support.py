"""Small test corpora and pure-Python reference implementations of the operators."""

import random
import re
import string
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            **dict.fromkeys(["text", "lang", "source"], pa.string()),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = [
    "score",
    "row",
    "rows",
    "lines",
    "node",
    "ids",
    "kept_text",
    "n_words",
    "host",
    "a.b",
]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text):
    return (text or "").translate(_TO_LOWER)


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_text(seed, num_words, vocab_size=2000, line_words=None):
    """Generate text from synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "tu", "sha", "é", "vo", "ni", "pe"]
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    words = [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]
    step = line_words or max(num_words, 1)
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, num_words, step)
    )


def corpus(spark, texts, num_partitions=3, **columns):
    """Create a DataFrame of documents with ids starting at 0, hash-partitioned by `doc_id`."""
    table = {
        "doc_id": range(len(texts)),
        "text": pa.array(texts, pa.string()),
        **columns,
    }
    return spark.createDataFrame(pa.table(table)).repartition(num_partitions, "doc_id")


def index_by_doc_id(rows):
    """Index the rows of a DataFrame or list by `doc_id`, asserting that ids are unique."""
    rows = rows if isinstance(rows, list) else rows.toArrow().to_pylist()
    assert max(Counter(row["doc_id"] for row in rows).values(), default=1) == 1
    return {row["doc_id"]: row for row in rows}


def read(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_document_texts(data_dir):
    """Map each `doc_id` to its text in id order, keeping the text that sorts last for duplicate ids."""
    rows = [row for row in read(data_dir, "documents") if row["doc_id"] is not None]
    return dict(sorted((row["doc_id"], row["text"] or "") for row in rows))


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def write_data_dir(data_dir, extra_columns=(), **tables):
    """Write the three tables, empty unless rows are given, and return the directory path."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        for column in extra_columns:
            table = table.append_column(
                column, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


def make_edge_case_tables():
    """Build tables with nulls in every column, empty and very long texts, ties, and duplicate rows and ids."""
    passage = generate_text(1, 70)
    item_text = generate_text(2, 25)
    # The addresses and numbers below are synthetic test data.
    texts = [
        *[
            None,
            "",
            " \t\r\n\x0b\x0c",
            "One",
            "one TWO",
            "ÉCOLE école İ ß K 😀 a\xa0b c",
        ],
        *[
            generate_text(3, 60_000, line_words=40),
            "x" * 30_000,
            "7" * 30_000,
            "la " * 5000,
            "la " * 40,
        ],
        *[
            passage,
            passage,
            f"{generate_text(4, 60)}\r\n{passage.upper()}\n\n{passage}!",
            passage[40:],
        ],
        f"{generate_text(5, 80)} {item_text.title().replace(' ', ', ')} {generate_text(6, 9)}",
        "😀 ann@example.org_bo@example.com +1 (555) 010-9999 or +12, 10.0.0.255 1.2.3.256 1.2.3.4.5",
        "4111 1111 1111 1111, 4111-1111-1111-1112 and 001.002.003.0004 a@b <|endoftext|>",
        "same line here\nsame line here\n \n \n# $ % & * | < >\x00",
        *[
            f"Home | About | Contact us\n{generate_text(seed, 70, line_words=9)}"
            for seed in range(7, 30)
        ],
    ]
    documents = [
        {
            "doc_id": index - 2,
            "text": text,
            "lang": [None, "en", "fr"][index % 3],
            "source": ["web", "web", None, "books"][index % 4],
            "n_chars": len(text) if text else None,
        }
        for index, text in enumerate(texts)
    ]
    documents += [
        documents[12],
        documents[20] | {"text": "Rival"},
        documents[21] | {"text": None},
    ]
    documents += [
        {"text": "a row without an id"},
        {},
        {"doc_id": 2**63 - 1, "text": passage},
    ]
    labels = [
        {"doc_id": n, "quality": int(n > 10), "toxic": int(n in (7, 8))}
        for n in range(45)
    ]
    labels += [labels[4], {"doc_id": 3}, {"quality": 1, "toxic": 1}]
    items = [
        (10, item_text),
        (9, item_text),
        (9, item_text),
        (3, None),
        (4, "?!"),
        (5, "ONE two"),
        (None, "İ ß"),
    ]
    benchmark = [{"item_id": item_id, "text": text} for item_id, text in items]
    return {"documents": documents, "labels": labels, "benchmark": benchmark}
