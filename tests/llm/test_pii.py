"""Tests for PII replacement. All names, numbers and addresses are synthetic."""

import ipaddress
import re
from collections import Counter

import pytest

from starvault.llm.entities import find_mentions, iban_check_digits, luhn_check_digit
from starvault.llm.names import FEMALE, GIVEN_NAMES, MALE
from starvault.llm.pii import replace_personal_data
from starvault.llm.queries import pseudonymised_texts
from starvault.llm.surrogates import (
    draw_surrogate,
    hash_entity,
    get_mention_shape,
    match_original_format,
)
from tests.llm.texts import create_documents_df, make_edge_case_rows

SECRET_KEY = b"made-up key"


def generate_surrogates(
    text: str, key: bytes = SECRET_KEY, attempt: int = 0
) -> list[str]:
    def make_surrogate(mention) -> str:
        surrogate = draw_surrogate(
            key,
            hash_entity(key, mention.kind, mention.value),
            mention.kind,
            get_mention_shape(mention),
            attempt,
        )
        return match_original_format(
            text[mention.start : mention.end], mention.kind, surrogate
        )

    return list(map(make_surrogate, find_mentions(text)))


@pytest.mark.parametrize(
    ("text", "kind", "mention", "form"),
    [
        (
            "to Jo.Li7@m.example.com.",
            "email",
            "Jo.Li7@m.example.com",
            r"[A-Z]\w\.[A-Z]\w\d@\w\.\w{7}\.com",
        ),
        ("иван@почта.рф", "email", "иван@почта.рф", r"[а-я]{4}@[а-я]{5}\.рф"),
        ("用户@example.org", "email", "用户@example.org", r"[一-鿿]{2}@[a-z]{7}\.org"),
        ("+1 (017) 555-0113%%%", "phone", "(017) 555-0113", r"\(\d{3}\) \d{3}-\d{4}"),
        ("call 212.555.0113", "phone", "212.555.0113", r"\d{3}\.\d{3}\.\d{4}"),
        ("+44 20 7946 0958", "phone", "20 7946 0958", r"\d\d \d{4} \d{4}"),
        ("01 99 00 12 34", "phone", "1 99 00 12 34", r"[1-9]( \d\d){4}"),
        ("٢١٢-٥٥٥-٠١١٣", "phone", "٢١٢-٥٥٥-٠١١٣", r"[٠-٩]{3}-[٠-٩]{3}-[٠-٩]{4}"),
        ("4111 1111 1111 1111", "card", "4111 1111 1111 1111", r"4\d{3}( \d{4}){3}"),
        (
            "DE89 3704 0044 0532 0130 00",
            "iban",
            "DE89 3704 0044 0532 0130 00",
            r"DE\d\d( \d{4}){4} \d\d",
        ),
        ("ssn 000-12-3456", "ssn", "000-12-3456", r"\d{3}-\d\d-\d{4}"),
        ("at 192.0.2.17.", "ipv4", "192.0.2.17", r"[12]\d\d\.\d\.\d\.\d\d"),
        (
            "2001:DB8::8A2E",
            "ipv6",
            "2001:DB8::8A2E",
            r"[0-9A-F]{4}:[0-9A-F]{3}::[0-9A-F]{4}",
        ),
        (
            'token = "04dbebab91ab8568"',
            "credential",
            "04dbebab91ab8568",
            r"[0-9a-f]{16}",
        ),
        ("ask Dr. O'Neil", "name", "O'Neil", r"[A-Z][a-z]+"),
        ("госпожа Петрова", "name", "Петрова", r"[А-Я][а-я]+(ова|ева|ина|ская)"),
    ],
)
def test_surrogates_preserve_type_script_and_format(text, kind, mention, form):
    assert [
        (match.kind, text[match.start : match.end]) for match in find_mentions(text)
    ] == [(kind, mention)]
    (surrogate,) = generate_surrogates(text)
    assert re.fullmatch(form, surrogate)
    assert (
        len(
            {
                mention,
                surrogate,
                *generate_surrogates(text, b"another key"),
                *generate_surrogates(text, attempt=20),
            }
        )
        == 4
    )


@pytest.mark.parametrize(
    "text",
    [
        "Version 2.0 of the General Public License",
        "on 2024-01-15 at 12:30:45",
        "1.2.3.4.5 or 999.1.1.1",
    ],
)
def test_non_pii_text_has_no_mentions(text):
    assert find_mentions(text) == []


def test_surrogates_have_valid_check_digits():
    card, iban = generate_surrogates("4111111111111111 and DE89370400440532013000")
    assert luhn_check_digit("7992739871") == "3"
    assert (
        luhn_check_digit(card[:-1]) == card[-1]
        and iban_check_digits(iban[:2], iban[4:]) == iban[2:4]
    )


def test_name_surrogates_preserve_gender_and_script():
    female, _, male, _, russian, surname, greek, _ = generate_surrogates(
        "Mary Holt, John Holt, Иван Петров, Ελένη Παππά"
    )
    assert [GIVEN_NAMES[name.lower()] for name in (female, male, russian, greek)] == [
        FEMALE,
        MALE,
        MALE,
        FEMALE,
    ]
    assert re.fullmatch(
        "[А-я]+ [А-я]+(ов|ев|ин|ский) [Ά-ώ]+", f"{russian} {surname} {greek}"
    )


def test_surrogates_are_consistent_across_formats_and_documents(spark):
    rows = [
        (1, "𝒳 Mary Holt; Holt; MARY; +1 (212) 555-0113; Mh@example.org"),
        (2, "Ms. Holt; John Holt; 212-555-0113; mh@example.org"),
    ]
    actual = {
        row.doc_id: row
        for row in replace_personal_data(
            create_documents_df(spark, rows), SECRET_KEY
        ).collect()
    }
    name, surname, upper_given_name, phone, email = (
        actual[1].text.removeprefix("𝒳 ").split("; ")
    )
    titled_name, other_name, same_phone, same_email = actual[2].text.split("; ")
    assert (
        name == f"{upper_given_name.capitalize()} {surname}"
        and titled_name == f"Ms. {surname}"
        and surname != "Holt"
    )
    assert other_name.endswith(f" {surname}") and other_name != name
    assert (
        re.sub(r"\D", "", phone) == "1" + same_phone.replace("-", "")
        and email == same_email.capitalize()
    )
    assert actual[1].replaced[0][:3] == (2, 6, "name") and actual[1].n_replaced == 6


def test_surrogates_are_unique_and_disjoint_from_originals_in_small_value_spaces(spark):
    addresses = [
        f"{a}.{b}.{c}.{d}"
        for a in range(1, 4)
        for b in range(1, 10)
        for c in range(1, 10)
        for d in (1, 2)
    ]
    names = [name.capitalize() for name in GIVEN_NAMES]
    rows = list(enumerate([*addresses, *(f"Dr. {name}" for name in names)]))
    actual = [
        row.text
        for row in replace_personal_data(create_documents_df(spark, rows), SECRET_KEY)
        .orderBy("doc_id")
        .collect()
    ]
    assert len(set(actual)) == len(rows) and set(actual).isdisjoint(
        text for _, text in rows
    )
    assert all(map(ipaddress.IPv4Address, actual[: len(addresses)]))


def test_preserves_non_pii_rows_and_replaces_duplicates_consistently(spark):
    duplicate_rows = [(None, "at 192.0.2.17 " * 5000)] * 2
    docs = create_documents_df(spark, [*make_edge_case_rows(), *duplicate_rows])
    actual = replace_personal_data(docs, SECRET_KEY).collect()
    unchanged = Counter(row[:2] for row in actual if not row.n_replaced)
    assert unchanged == Counter(
        (doc_id, text or "") for doc_id, text in make_edge_case_rows()
    )
    first, second = (row for row in actual if row.n_replaced)
    assert (
        first == second and first.text == first.text[:14] * 5000 != duplicate_rows[0][1]
    )
    assert replace_personal_data(docs.limit(0), SECRET_KEY).collect() == []


def test_replaces_all_pii_values_in_sample(spark, sample_dir):
    pii_pattern = re.compile(
        r"\w[\w.]*@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+"
    )
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    original_values = set(pii_pattern.findall(" ".join(texts.values())))
    assert len(original_values) > 30
    for row in pseudonymised_texts(spark, sample_dir).collect():
        assert original_values.isdisjoint(pii_pattern.findall(row.text))
        assert len(pii_pattern.findall(row.text)) == len(
            pii_pattern.findall(texts[row.doc_id])
        )
        assert row.text == texts[row.doc_id] or re.search(r"\d", texts[row.doc_id])
