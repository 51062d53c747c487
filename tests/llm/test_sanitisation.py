"""Tests for PII redaction against reference regexes and term co-occurrence counts.

All addresses, numbers and names in this module are synthetic.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import defaultdict

from estiva.llm import queries
from estiva.llm.identifiers import IDENTIFIERS, EntityType
from estiva.llm.sanitisation import RedactionPolicy, sanitise
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, sample_dir
from tests.support.compare import assert_same_rows, collect_rows, read_table_rows


def passes_luhn(digits: str) -> bool:
    return (
        sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1]))
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_expected_identifiers(text: str) -> list[tuple[str, int, int, str]]:
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            value = digits if kind in ("card", "phone") else match[0].lower()
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, value.split("."))) <= 255)
                or (kind == "card" and 12 <= len(value) <= 19 and passes_luhn(value))
                or (kind == "phone" and 9 <= len(value) <= 15)
            ):
                spans.append((kind, *match.span(), value))
    return sorted(spans, key=lambda span: span[1])


def find_expected_spans(texts: list[str]) -> list[list[tuple[str, int, int]]]:
    identifier_spans = [find_expected_identifiers(text) for text in texts]
    inverted_index = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for key in [
            *re.findall(r"[^\W_]+", text.lower()),
            *[(s[0], s[3]) for s in identifier_spans[doc_id]],
        ]:
            inverted_index[key].add(doc_id)

    def reveals_identifier(term: str, identifier: tuple) -> bool:
        shared_doc_ids = inverted_index[term] & inverted_index[identifier]
        information_content = math.log(len(texts) / len(inverted_index[identifier]))
        pmi = information_content + math.log(
            len(shared_doc_ids) / len(inverted_index[term])
        )
        return (
            len({texts[i] for i in shared_doc_ids}) >= 3
            and pmi >= 0.9 * information_content > 0
        )

    result = []
    for text, spans in zip(texts, identifier_spans):
        term_spans = [
            ("term", *match.span())
            for match in re.finditer(r"[^\W_]+", text if spans else "")
            if any(
                reveals_identifier(match[0].lower(), (kind, value))
                for kind, _, _, value in spans
            )
            if not any(start <= match.start() < end for _, start, end, _ in spans)
        ]
        result.append(
            sorted([span[:3] for span in spans] + term_spans, key=lambda span: span[1])
        )
    return result


def test_identifiers_match_reference_patterns(cluster):
    rng = random.Random(0)
    tokens = [
        *"a.@+- ()_😀\n\ufeff",
        "1",
        "0255",
        "256",
        "1.2",
        "b.c",
        "x@y.z",
        "4111 1111 1111 1111",
        "+49 30",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 60))) for _ in range(1500)]
    texts += [
        "a@b.c+d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "+1.2.3.45678901 0.0.0.0",
        "+000000000000",
    ]
    results = collect_rows(
        sanitise(documents(cluster, enumerate(texts))).orderBy("doc_id")
    )
    assert [
        [tuple(span.values())[:3] for span in spans] for _, _, spans in results
    ] == find_expected_spans(texts)
    assert {span["kind"] for _, _, spans in results for span in spans} >= set(
        REFERENCE_PATTERNS
    )


def test_quasi_identifiers_are_generalised_or_removed(cluster):
    pii_texts = [
        f"😀{word}: Zyxwa of Marbleton wrote from ann@example.org." for word in "ABC"
    ]
    clean_texts = [
        f"Someone of market {number} wrote from home" for number in range(60)
    ]
    duplicate_texts = ["Quirk is at 192.0.2.7"] * 5
    results = collect_rows(
        sanitise(
            documents(cluster, enumerate(pii_texts + clean_texts + duplicate_texts))
        ).orderBy("doc_id")
    )
    assert [text for _, text, _ in results] == [
        *[f"😀{word}: [REMOVED] of mar* wrote from [EMAIL]." for word in "ABC"],
        *clean_texts,
        *["Quirk is at [IP]"] * 5,
    ]


def test_edge_case_rows_and_long_repetitive_texts(cluster):
    many_emails = "".join(f"é u{number}@example.org " for number in range(5_000))
    unchanged_texts = [
        *EDGE_CASE_TEXTS,
        "7" * 200_000,
        "a" * 200_000 + "@",
        "1-" * 100_000,
        "+1" + " " * 100_000,
    ]
    redactions = {
        "\ufeff+1.22.33.44.55 \ufeffx": "\ufeff[PHONE] \ufeffx",
        "a@b" + ".c" * 50_000: "[EMAIL]",
        **{
            many_emails + suffix: "[REMOVED] [EMAIL] " * 5_000 + suffix
            for suffix in "xyz"
        },
    }
    cases = [(text, text) for text in unchanged_texts] + list(redactions.items())
    rows = [*enumerate(cases), *[(None, ("x@y.z", "[EMAIL]")), (4, ("one", "one"))] * 2]
    docs = documents(cluster, [(i, original) for i, (original, _) in rows])
    expected = [(i, redacted) for i, (_, redacted) in rows]
    assert_same_rows(sanitise(docs).drop("spans"), expected)


def test_redacts_custom_entity_types(spark):
    policy = RedactionPolicy(
        kinds=(*IDENTIFIERS, EntityType("patient", r"\bP-[0-9]++"))
    )
    result_df = sanitise(
        documents(spark, [(1, "P-17 paid with 4111-1111-1111-1111")]), policy
    )
    assert result_df.first().text == "[PATIENT] paid with [CARD]"


def test_empty_table(spark):
    assert collect_rows(sanitise(documents(spark, []))) == []


def test_personal_data(spark):
    def format_spans(spans: list[tuple]) -> str:
        return ",".join("{}:{}:{}".format(*span) for span in spans)

    docs = read_table_rows(sample_dir(), "documents")
    expected = []
    for doc, spans in zip(docs, find_expected_spans([doc.text for doc in docs])):
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        identifier_spans = format_spans([span for span in spans if span[0] != "term"])
        expected.append(
            (
                doc.doc_id,
                *counts,
                hashlib.sha256(identifier_spans.encode()).hexdigest(),
                format_spans(spans),
            )
        )
    result_df = queries.personal_data(spark, sample_dir())
    assert_same_rows(result_df.drop("n_term", "sanitised_sha256"), expected)
