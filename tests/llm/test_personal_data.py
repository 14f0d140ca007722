"""Test PII seed detection against reference regexes, and PII discovery by bootstrapping.

All addresses and numbers in these tests are synthetic.
"""

import random
import re
from hashlib import sha256

from tallywing.llm.personal_data import find_personal_data
from tallywing.llm.queries import personal_data_spans
from tests.llm.support import index_by_doc_id, corpus, read_document_texts


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    reversed_digits = digits(value)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * d, 10)) for d in reversed_digits[1::2])
    ) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda v: all(int(octet) <= 255 for octet in v.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 16 <= len(digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15),
}
REQUIRED_SUBSTRINGS = {"email": "@", "ip": "."}


def find_seed_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        if REQUIRED_SUBSTRINGS.get(kind, "") in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_seed_spans_match_reference_regexes(result_of, folder):
    texts = read_document_texts(folder)
    rows = index_by_doc_id(result_of(personal_data_spans, folder))
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        seed_spans, row = find_seed_spans(text), rows[doc_id]
        serialized = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in seed_spans
        )
        assert row["base_sha256"] == sha256(serialized.encode()).hexdigest()
        assert re.fullmatch(rf"{serialized}(,?likely_\w+:\d+:\d+)*", row["spans"])
        assert [row[f"n_{k}"] for k in PII_RULES] == [
            sum(s[0] == k for s in seed_spans) for k in PII_RULES
        ]


def test_seed_spans_match_reference_on_fuzzed_text(spark):
    rng = random.Random(0)
    fragments = [*"a_@..-+( )😀\n", "@x.y", "0", "12", "255", "256", ".1.2", "+49"]
    fragments.append("4111 1111 1111 1111")
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(1500)]
    spans_df = find_personal_data(corpus(spark, texts), rounds=0).filter(
        "NOT discovered"
    )
    expected = [
        (n, *span) for n, text in enumerate(texts) for span in find_seed_spans(text)
    ]
    assert {span[1] for span in expected} == PII_RULES.keys()
    assert sorted(
        spans_df.select("doc_id", "kind", "start", "end").collect()
    ) == sorted(expected)


def test_bootstrapping_discovers_new_formats_over_multiple_rounds(spark):
    local_numbers = [f"(030) 5550 10{n}" for n in range(8)]
    texts = [f"Please call me on +44 20 5550 01{n:02} today." for n in range(40)]
    texts += [f"Or call me on {number} today." for number in local_numbers]
    texts += [f"Our hotline: {number}." for number in [*local_numbers, "0800-TEST-42"]]
    texts += [f"See order 2024-{n:04} below." for n in range(30)]
    texts += ["See order +44 20 5550 0100 below."] * 100
    docs_df = corpus(spark, texts)

    def discover_values(rounds):
        spans = (
            find_personal_data(docs_df, rounds=rounds).filter("discovered").collect()
        )
        assert all(
            texts[span.doc_id][span.start : span.end] == span.value for span in spans
        )
        return {(span.kind, span.value) for span in spans}

    assert discover_values(1) == {("phone", number) for number in local_numbers}
    assert discover_values(3) == {
        ("phone", number) for number in [*local_numbers, "0800-TEST-42"]
    }


def test_learns_new_pii_type_from_known_values(spark):
    texts = [f"Patient number PX-{n:05} was seen in room 101-{n:03}" for n in range(8)]
    known_df = spark.createDataFrame(
        [("patient", f"PX-{n:05}") for n in range(6)], ["kind", "value"]
    )
    spans_df = find_personal_data(corpus(spark, texts), known_df).select(
        "kind", "value"
    )
    assert sorted(spans_df.collect()) == [("patient", f"PX-{n:05}") for n in range(8)]


def run_pii_discovery(spark, texts, known_df=None):
    spans = (
        find_personal_data(corpus(spark, texts), known_df)
        .filter("discovered")
        .collect()
    )
    assert all(
        texts[span.doc_id][span.start : span.end] == span.value for span in spans
    )
    return sorted((span.doc_id, span.kind, span.value) for span in spans)


def test_high_confidence_patterns_match_any_format_but_skip_ordinary_words(spark):
    values = ["quietheron", "ann at example dot org", "4711"]
    texts = [
        f"😀 My E-Mail: {value}, or\nagain my e-mail ({value})." for value in values
    ]
    texts += [f"My e-mail: user{n}@example.org" for n in range(20)]
    texts += [f"Write to user{n}@example.org" for n in range(8)]
    texts += [f"Go to {letter * 3}" for letter in "abcdefghijkl"] + [
        "Room 4711",
        "",
        None,
    ]
    expected = [(n, "email", value) for n, value in enumerate(values)]
    assert run_pii_discovery(spark, texts) == sorted(expected * 2)


def test_known_values_in_any_format_are_detected_and_used_as_seeds(spark):
    names = ["quietheron", "Ann Lee", "Bo O'Neil (jr)", "417", "wren", "Ann"]
    texts = [f"Posted by {name} yesterday" for name in [*names, "newcomer"]]
    texts += ["A wren, two wrens, a wren-like call and Ann Lee."]
    known_df = spark.createDataFrame(
        [("user", name) for name in names], ["kind", "value"]
    )
    expected = [(n, "user", name) for n, name in enumerate([*names, "newcomer"])]
    expected += [(7, "user", "Ann Lee"), (7, "user", "wren")]
    assert run_pii_discovery(spark, texts, known_df) == expected
