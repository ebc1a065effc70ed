"""All addresses, numbers and credentials here are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from gradeloom.execution import create_local_df
from gradeloom.llm import jobs, pii, pii_candidates, pii_examples
from tests.llm.corpus import (
    sort_rows,
    make_document_rows,
    edge_case_rows,
    table,
    collect_sorted_tuples,
)
from tests.support import collect_by_key, load, collect_records


def extract_digits(value):
    return [int(char) for char in value if char in "0123456789"]


def passes_luhn(value):
    digits = extract_digits(value)[::-1]
    return (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 14 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_valid_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def spans_to_tuples(spans):
    return [tuple(span.values()) for span in spans]


@pytest.fixture(scope="module")
def detector(spark):
    return pii.default_detector(spark)


def test_strict_spans_match_plain_patterns_and_always_stay(spark, detector):
    chance = random.Random(0)
    fragments = [
        *"a.@+-_ (😀\n",
        "1",
        "25",
        "256",
        "007",
        "1.2.",
        "x@y.z",
        "+1 (202) 555-0100",
    ]
    fragments += ["4111 1111 1111 1111", "30569309025904", "10.0.0.1", "٣"]
    texts = [
        "".join(chance.choices(fragments, k=chance.randint(1, 25)))
        for _ in range(1_500)
    ]
    for row in collect_records(
        pii.find_pii(table(spark, make_document_rows(texts)), detector)
    ):
        assert spans_to_tuples(row["strict_spans"]) == find_valid_spans(row["text"])
        assert set(spans_to_tuples(row["spans"])) >= set(
            spans_to_tuples(row["strict_spans"])
        )
        assert len(set(spans_to_tuples(row["spans"]))) == len(row["spans"])


def test_unseen_sentences_are_labelled_well(spark, detector):
    chance = random.Random(7)
    texts, truths = zip(*(pii_examples.example(chance) for _ in range(1_000)))
    found = collect_by_key(
        pii.find_pii(table(spark, make_document_rows(texts)), detector), "doc_id"
    )
    true = {(place, span) for place, spans in enumerate(truths) for span in spans}
    taken, strict = (
        {
            (place, span)
            for place, row in found.items()
            for span in spans_to_tuples(row[column])
        }
        for column in ("spans", "strict_spans")
    )
    assert len(taken & true) >= 0.95 * len(true) > 2 * len(strict & true)
    assert len((taken - strict) & true) >= 0.95 * len(taken - strict)


def test_redaction_uses_context_and_leaves_the_rest_alone(spark, detector):
    cases = {
        "\ufeff😀 ann@example.com, é 10.1.2.3": "\ufeff😀 [EMAIL], é [IP]",
        "please call 202-555-0143 today": "please call [PHONE] today",
        "your order 202-555-0143 has shipped": "your order 202-555-0143 has shipped",
        "write to ann [at] example [dot] com now": "write to [EMAIL] now",
        "so +1 (202) 555-0143 4111111111111111 then": "so [PHONE] [CARD] then",
        "root@10.1.2.3 logged in": "[EMAIL] logged in",
        "Apache License, Version 2.0, on 2021-03-14": "Apache License, Version 2.0, on 2021-03-14",
        "a@b.co " * 10_000: "[EMAIL] " * 10_000,
        "x" * 200_000 + "@ " + "1" * 200_000: "x" * 200_000 + "@ " + "1" * 200_000,
        "a@b" + ".c" * 50_000: "[EMAIL]",
    }
    redacted = pii.redact_pii(table(spark, make_document_rows(list(cases))), detector)
    assert collect_by_key(redacted, "doc_id", value="text") == dict(
        enumerate(cases.values())
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_rows_without_personal_data_pass_unchanged(spark, detector, rows):
    docs = table(spark, rows)
    redacted = pii.redact_pii(docs, detector)
    assert redacted.columns == docs.columns
    assert collect_sorted_tuples(redacted, "doc_id", "text", "source") == sort_rows(
        rows
    )


def test_guards_cost_no_candidate(spark, monkeypatch):
    chance = random.Random(1)
    fragments = [*":.@ x", "dead", "beef", "::", " at ", " dot ", "[at]", "2025550143"]
    texts = [
        "".join(chance.choices(fragments, k=chance.randint(1, 9))) for _ in range(2_000)
    ]

    def proposals():
        searches = pii_candidates.candidate_spans, pii_candidates.strict_spans
        found = {
            search.__name__: F.sort_array(search(F.col("text"))) for search in searches
        }
        return collect_by_key(
            table(spark, make_document_rows(texts)).withColumns(found), "doc_id"
        )

    guarded = proposals()
    monkeypatch.setattr(
        pii_candidates, "GUARDS", dict.fromkeys(pii_candidates.GUARDS, "")
    )
    assert proposals() == guarded
    plain_words = [
        row for row in guarded.values() if not re.search(r"[0-9@\[]|dot", row["text"])
    ]
    assert any(row["candidate_spans"] for row in plain_words)


def test_handwritten_sentences_in_shapes_that_training_lacks(spark, detector):
    private = {
        "host dead:beef::cafe down": "host [IP] down",
        "The gateway answers on fd00:12::9 again.": "The gateway answers on [IP] again.",
        "Ring the front desk: 020 7946 0958.": "Ring the front desk: [PHONE].",
        "My cell is 415 555 0132, evenings only": "My cell is [PHONE], evenings only",
        "Reach Kim on (312)555-0188 after noon": "Reach Kim on [PHONE] after noon",
        "Mail jo_b at mail dot example dot edu please": "Mail [EMAIL] please",
        "Charge my Visa 4000-1234-5678-9011, thanks": "Charge my Visa [CARD], thanks",
        "Their social security no. is 123456789.": "Their social security no. is [SSN].",
        "Pay to IBAN FR14 2004 1010 0505 0001 3M02 606 today": "Pay to IBAN [IBAN] today",
    }
    harmless = [
        "see pages 101-120-2019 of it",
        "The sample held 4111111111111112 cells.",
        "Bins 1000 2000 3000 4001 were empty.",
        "Ticket 312-555-0188 was closed on 2019-04-30.",
        "It ran from 12:30:45 until 13:02:10, in 1999-2004.",
        "ISBN 978-0-306-40615-7 costs 1 250 000 euros.",
        "The code is hosted at example.org now.",
        "Pi is roughly 3.14159265358979 here.",
    ]
    cases = private | {text: text for text in harmless}
    redacted = pii.redact_pii(table(spark, make_document_rows(list(cases))), detector)
    assert collect_by_key(redacted, "doc_id", value="text") == dict(
        enumerate(cases.values())
    )


def test_credentials_are_redacted_but_digests_and_names_stay(spark, detector):
    # Made up for the test: none of these opens anything.
    token = "n0tReal7x" * 3
    digest = hashlib.sha1(b"made up").hexdigest()
    private = {
        f'export SERVICE_KEY="{token}" first': 'export SERVICE_KEY="[SECRET]" first',
        f"Authorization: Bearer {token}\nAge: 12": "Authorization: Bearer [SECRET]\nAge: 12",
        f"{{'client_secret': '{digest}'}}": "{'client_secret': '[SECRET]'}",
        f"I pasted glpat-{token} by mistake.": "I pasted [SECRET] by mistake.",
        "Log in with password: made4Up&77 today": "Log in with password: [SECRET] today",
    }
    harmless = [
        f"Fixed in revision {digest} last week.",
        f"The lock file says integrity={digest}.",
        "The key: understanding comes first.",
        "Read docs/releases/2021/03/upgrade-notes before you start.",
        'Set partition_key = "customer_region" there.',
        "Donaudampfschifffahrtsgesellschaft was founded in 1829.",
    ]
    cases = private | {text: text for text in harmless}
    redacted = pii.redact_pii(table(spark, make_document_rows(list(cases))), detector)
    assert collect_by_key(redacted, "doc_id", value="text") == dict(
        enumerate(cases.values())
    )


@pytest.mark.parametrize("count", [0, 40])
def test_without_both_classes_only_well_formed_values_are_found(spark, count):
    examples = [(f"order 202-555-01{number:02}", []) for number in range(count)]
    untrained = pii.fit_detector(create_local_df(spark, examples, pii_examples.SCHEMA))
    redacted = pii.redact_pii(
        table(spark, make_document_rows(["call 202-555-0143 or a@b.co"])), untrained
    )
    assert collect_sorted_tuples(redacted, "text") == [
        ("call 202-555-0143 or [EMAIL]",)
    ]


def test_the_shared_documents_match_brute_force(spark, medium_dir):
    found = collect_by_key(jobs.detect_pii_spans(spark, medium_dir), "doc_id")
    for doc in load(medium_dir, "documents"):
        row, spans = found.pop(doc["doc_id"]), find_valid_spans(doc["text"] or "")
        listed = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(s[0] == kind for s in spans) for kind in PII_RULES
        )
        assert set(listed) <= set(row["spans"].split(","))
        assert row["n_spans"] == row["spans"].count(":") // 2
    assert not found
