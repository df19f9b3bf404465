"""Tests that pseudonymization preserves formats and referential integrity. All PII and credentials are synthetic."""

import re
from datetime import datetime

import pytest

from marketflow.llm import pii, queries
from marketflow.llm.feistel import FeistelPermutation
from tests.llm.support import table

KEY = b"a key made up for the test"
PII_SAMPLES = {
    "card": ["4111111111111111", "4111-1111-1111-1111", "3782 822463 10005"],
    "iban": [
        "GB82WEST12345698765432",
        "GB82 WEST 1234 5698 7654 32",
        "BE68 5390 0754 7034",
    ],
    "ssn": ["078-05-1120", "899-99-9999"],
    "phone": ["+1 (017) 555-0100", "017-555-0100", "+44 20 7946 0958"],
    "ip_address": ["192.0.2.17", "10.0.0.255"],
    "date": ["2024-02-29", "02/29/2024", "29.02.2024"],
    "email": ["Jo.81@mail7.example.com", "jo.81@mail7.example.com"],
    "access_key": ["AKIA" + "MADEUP0123456789"],
}
NON_PII_TEXT = "4111111111111112 GB00WEST12345698765432 666-12-3456 1.2.3.256 1.2.3.4.5 2023-02-29 v4.0 token: whatever"


def pseudonymize_texts(spark, texts: list, key: bytes = KEY) -> list:
    return (
        pii.pseudonymize(table(spark, "documents", enumerate(texts)), key)
        .orderBy("doc_id")
        .collect()
    )


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


@pytest.mark.parametrize("size", [1, 2, 3, 10, 26, 100, 1001])
def test_feistel_permutation_is_bijective_for_any_domain_size(size):
    permutation = FeistelPermutation(KEY, "test", size)
    assert [
        permutation.backward(permutation.forward(value)) for value in range(size)
    ] == list(range(size))
    successors = [permutation.successor(value) for value in range(size)]
    assert sorted(successors) == list(range(size))
    assert size == 1 or all(
        successor != value for value, successor in enumerate(successors)
    )


def test_pseudonyms_preserve_format_and_pass_validation(spark):
    kinds, values = zip(
        *[(kind, value) for kind, values in PII_SAMPLES.items() for value in values]
    )
    first_pass = pseudonymize_texts(spark, [f"é {value}, end" for value in values])
    second_pass = pseudonymize_texts(spark, [row.text for row in first_pass])
    for kind, value, row, second_row in zip(
        kinds, values, first_pass, second_pass, strict=True
    ):
        assert value not in row.text and shape(row.text) == shape(f"é {value}, end")
        assert (
            list(map(tuple, row.pii_spans))
            == list(map(tuple, second_row.pii_spans))
            == [(kind, 2, 2 + len(value))]
        )


def test_pseudonyms_are_consistent_across_documents_and_formats_but_differ_by_key(
    spark,
):
    values = [value for values in PII_SAMPLES.values() for value in values] + [
        "February 29, 2024",
        "29 Feb 2024",
    ]
    pseudonyms = {
        value: row.text
        for value, row in zip(values, pseudonymize_texts(spark, values), strict=True)
    }
    for kind in ("card", "iban", "phone", "email"):
        assert (
            len(
                {
                    re.sub(r"\W", "", pseudonyms[value]).lower()[-10:]
                    for value in PII_SAMPLES[kind][:2]
                }
            )
            == 1
        )
    date_formats = ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%B %d, %Y", "%d %b %Y"]
    dates = [pseudonyms[value] for value in PII_SAMPLES["date"] + values[-2:]]
    assert len(set(map(datetime.strptime, dates, date_formats))) == 1
    assert not {
        row.text for row in pseudonymize_texts(spark, values, b"another key made up")
    } & set(pseudonyms.values())


def test_non_pii_text_and_other_columns_are_unchanged(spark):
    texts = [
        None,
        "",
        "plain words",
        NON_PII_TEXT,
        NON_PII_TEXT,
        "7" * 300_000,
        "a" * 300_000 + "@",
    ]
    rows = pseudonymize_texts(spark, texts)
    assert [(row.text, row.pii_spans, row["a.b"]) for row in rows] == [
        (text, [], "own") for text in texts
    ]


def test_detects_adjacent_pii_at_end_of_long_text(spark):
    tail = "+1 (826) 555-0181 192.0.2.1 2020 4111 1111 1111 1111!! "
    tail += 'TOKEN = "0123456789abcdef"### password=hunter2hunter2'
    (row,) = pseudonymize_texts(spark, ["word " * 200_000 + tail])
    assert [span.kind for span in row.pii_spans] == [
        "phone",
        "ip_address",
        "card",
        "secret",
        "secret",
    ]
    assert (
        shape(row.text[-len(tail) :]) == shape(tail)
        and " 2020 " in row.text
        and "hunter2" not in row.text
    )


def test_query_reads_key_from_session_config(spark, small_market, settings):
    with pytest.warns(UserWarning, match="anyone can undo"):
        default_rows = (
            queries.pseudonymized_documents(spark, small_market)
            .filter("n_replaced > 0")
            .collect()
        )
    settings({queries.PSEUDONYM_KEY_SETTING: KEY.decode()})
    keyed_rows = (
        queries.pseudonymized_documents(spark, small_market)
        .filter("n_replaced > 0")
        .collect()
    )
    assert len(default_rows) == len(keyed_rows) > 0 and not {
        row.text for row in default_rows
    } & {row.text for row in keyed_rows}
