"""Tests for detecting and redacting PII and quasi-identifiers. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from math import log

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenantry.llm import queries
from tenantry.llm.identifiers import find_identifiers
from tenantry.llm.personal_data import (
    DisclosurePolicy,
    find_personal_data,
    find_revealing_terms,
    sanitize,
)
from tests.helpers import collect_by_key, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)

NUMBERS = [
    "255",
    "256",
    "0007",
    "1.2.3.4",
    "4111111111111111",
    "4111 1111",
    "+1 555 0100",
]
FRAGMENTS = [*"a@.-+ ()10é", "x.y", "@b.c", *NUMBERS]


def reference_pii_search(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(digits):
        return (
            sum(digits[::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert [match[:3] for match in find_identifiers(text)] == reference_pii_search(text)


def test_long_words_and_numbers_do_not_cause_excessive_backtracking():
    assert find_identifiers("a" * 10**6 + " @b.c " + "1" * 10**6 + ".1.1.1") == []


def make_sample_messages():
    texts = [
        f"{generate_text(seed, 30)} Ünï Quillon Zarvath, q.z@mail.example {generate_text(seed + 50, 30)}"
        for seed in range(20)
    ]
    texts += ["Ask Quillon Zarvath about it.", "Zarvath is also a village."]
    return texts + [
        f"{generate_text(seed, 40)} ünï quite q z mail example"
        for seed in range(100, 700)
    ]


@pytest.mark.parametrize("sieve_bytes", [8, 2**20])
def test_names_correlated_with_an_email_are_generalised_or_removed(spark, sieve_bytes):
    texts = make_sample_messages()
    masked = [text.replace("q.z@mail.example", "[EMAIL]") for text in texts]
    expected = [text.replace("Quillon Zarvath", "Qui* [REMOVED]") for text in masked]
    cleaned = sanitize(
        documents(spark, texts), DisclosurePolicy(sieve_bytes=sieve_bytes)
    )
    assert collect_by_key(cleaned, "doc_id", "text") == dict(enumerate(expected))


def test_disclosure_is_mutual_information_over_information_content(spark):
    num_docs = len(make_sample_messages())
    expected = [
        log(num_docs * 20 / (20 * doc_freq)) / log(num_docs / 20)
        for doc_freq in (22, 22, 21)
    ]
    assert values(
        find_revealing_terms(documents(spark, make_sample_messages())), "disclosure"
    ) == pytest.approx(expected)


@pytest.mark.parametrize("near", [0, 10])
def test_name_is_redacted_regardless_of_distance_from_email(spark, near):
    pii_texts = [
        f"Zarvath {generate_text(seed, 2 if seed < near else 40)} q.z@mail.example"
        for seed in range(20)
    ]
    texts = pii_texts + [
        f"{generate_text(seed, 40)} q z mail example" for seed in range(100, 700)
    ]
    expected = [
        text.replace("q.z@mail.example", "[EMAIL]").replace("Zarvath", "[REMOVED]")
        for text in texts
    ]
    assert collect_by_key(sanitize(documents(spark, texts)), "doc_id", "text") == dict(
        enumerate(expected)
    )


def test_each_document_is_counted_once_per_identifier(spark):
    pii_texts = [
        f"Zarvath Zarvath {f'and{mark} ' * 20} q@mail.example q@mail.example 10.0.0.1"
        for mark in ",;:!"
    ]
    texts = [
        *pii_texts,
        pii_texts[0],
        "Zarvath",
        *["10.0.0.1"] * 50,
        *["and q mail example 10 0 1"] * 300,
    ]
    expected = log(len(texts) * 5 / (5 * 6)) / log(len(texts) / 5)
    assert values(
        find_revealing_terms(documents(spark, texts)), "disclosure"
    ) == pytest.approx([expected] * 2)


def test_disclosure_matches_brute_force_cooccurrence_counts(spark):
    rng = random.Random(0)
    terms = [consonant + vowel for consonant in "bcdfghjk" for vowel in "aeiou"]
    records = []
    for _ in range(300):
        people = rng.sample(range(10), rng.choice([0, 0, 1, 2]))
        correlated_terms = {
            terms[3 * person + n]
            for person in people
            for n in range(3)
            if rng.random() < 0.8
        }
        records.append((people, correlated_terms | set(rng.sample(terms[20:], 2))))
    texts = [
        " ".join([*words, *(f"9.9.9.{n} 8.8.8.{n}" for n in ids), "!" * i])
        for i, (ids, words) in enumerate(records)
    ]

    def compute_disclosure(person, term):
        term_docs = [
            people
            for (people, _), text in zip(records, texts)
            if term in re.findall(r"\w+", text)
        ]
        joint_freq, person_freq = (
            sum(person in ids for ids in docs)
            for docs in (term_docs, [record[0] for record in records])
        )
        return (
            log(300 * joint_freq / (person_freq * len(term_docs)))
            / log(300 / person_freq)
            if joint_freq >= 3
            else 0
        )

    max_scores = [
        max(compute_disclosure(person, term) for person in range(10))
        for term in [*terms, *"0123456789"]
    ]
    actual = values(
        find_revealing_terms(
            documents(spark, texts), DisclosurePolicy(min_disclosure=0.6)
        ),
        "disclosure",
    )
    # Each score appears twice because each of these short terms is also its own stem.
    assert actual == pytest.approx(
        sorted(2 * [score for score in max_scores if score >= 0.6])
    )


def test_emails_that_always_cooccur_are_grouped_as_one_entity(spark, stored_steps):
    addresses = [f"p{n}@mail.example" for n in range(3000)]
    pages = [
        " ".join(random.Random(page).sample(addresses, len(addresses)))
        for page in range(3)
    ]
    revealing_terms = find_revealing_terms(
        documents(spark, pages + [generate_text(seed, 10) for seed in range(50)])
    )
    assert [
        step.count()
        for step in stored_steps
        if {"entity", "in_text"} <= set(step.columns)
    ] == [len(pages)]
    assert revealing_terms.count() > 3000


def test_exact_duplicates_produce_no_revealing_terms(spark):
    texts = ["Quillon q@mail.example"] * 10 + [
        generate_text(seed, 10) for seed in range(50)
    ]
    assert find_revealing_terms(documents(spark, texts)).count() == 0


def test_near_duplicates_with_an_email_keep_non_pii_words(spark):
    page = generate_text(900, 302)
    near_duplicates = [
        f"{replace_words(page, [50 * copy], f'm{copy}')} shop@mail.example"
        for copy in range(5)
    ]
    texts = [page, *near_duplicates, *(generate_text(seed, 40) for seed in range(300))]
    expected = [text.replace("shop@mail.example", "[EMAIL]") for text in texts]
    assert collect_by_key(sanitize(documents(spark, texts)), "doc_id", "text") == dict(
        enumerate(expected)
    )


def test_report_orders_spans_by_kind_and_start_offset(spark, tmp_path):
    texts = [
        "😀 +1 (555) 010-0199 or 10.0.0.1, a@b.example, 4111-1111-1111-1111, 1.2.3.256",
        None,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spans = "email:33:44,ip:23:31,card:46:65,phone:2:19"
    assert values(
        queries.personal_data_spans(spark, str(tmp_path)).drop("replacements")
    ) == [
        (0, 1, 1, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans, 0),
        (1, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "", 0),
    ]


def test_handles_edge_case_rows_and_overlapping_spans(spark):
    def make_docs(*texts):
        return with_conflicting_columns(
            documents(spark, [*EDGE_CASE_ROWS, *zip([None, 5, 5], texts)])
        )

    docs = make_docs("at 10.0.0.1", "call +4222222222222.", "call +4222222222222.")
    assert values(sanitize(docs)) == values(
        make_docs("at [IP]", "call [PHONE].", "call [PHONE].")
    )


def test_empty_input_returns_no_rows(no_docs):
    assert find_personal_data(no_docs).count() == 0
