import math
import random
import re

import pytest

from claimsift.llm import queries
from claimsift.llm.pii import sanitise, compute_term_disclosure
from tests.helpers import assert_same_rows, get_physical_plan, records, read_records
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df

# All names, addresses and numbers are synthetic test data.
PII_DOCUMENTS = [
    *(f"Write to Zyxwa Theodric at zt@example.org about order {n}." for n in range(4)),
    *["Ask Copied Twin at twin@example.org"] * 5,
    *(f"Please write to the shop about order {n}, says Theresa." for n in range(31)),
]
TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "255",
    "256",
    "4111 1111",
    "11111111",
    "😀",
]


def test_pii_report_matches_reference_regexes(spark, corpus):
    docs = read_records(corpus, "documents")
    report_df = queries.pii_spans(spark, corpus)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(report_df))
    expected = brute_force.build_span_report(
        docs, brute_force.PII_RULES, by_start=False
    )
    assert_same_rows(records(report_df.drop("spans")), expected)


def test_spans_match_reference_regexes_on_edge_cases_and_long_inputs(spark):
    rng = random.Random(0)
    texts = [
        "a@b.c_d@e.f;4111-1111-1111-1111;4111111111111112;+1 (555) 555-0100;1.2.3.256;0001.2.3.4",
        "x@y" + ".z" * 20_000 + " " + "1 " * 20_000 + "\n" + "10.0.0.1, " * 3_000,
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 40)))
            for _ in range(1_500)
        ),
    ]
    *rows, long_token_row = sorted(
        sanitise(make_documents_df(spark, [*texts, "7" * 500_000])).collect()
    )
    for row, text in zip(rows, texts, strict=True):
        regex_spans = [
            (s.kind, s.start, s.end)
            for s in row.spans
            if s.kind in brute_force.PII_RULES
        ]
        assert regex_spans == brute_force.spans(text, brute_force.PII_RULES)
    # The invalid card number, 2 and 3 are not PII entities; they are masked as terms unique to this text.
    assert rows[0].text == "[EMAIL][EMAIL];[CARD];411*;[PHONE];1.*.*.256;[IP]"
    assert (long_token_row.spans, len(long_token_row.text)) == ([], 500_000)


def test_disclosure_is_fraction_of_entity_information_content(spark):
    disclosure = dict(
        compute_term_disclosure(make_documents_df(spark, PII_DOCUMENTS)).collect()
    )
    assert (
        disclosure["zyxwa"]
        == disclosure["theodric"]
        == disclosure["zyx*"]
        == pytest.approx(1)
    )
    assert disclosure["at"] == pytest.approx(
        math.log(5 / 9 / (5 / 40)) / math.log(40 / 5)
    )
    assert disclosure["the*"] == pytest.approx(math.log(40 / 35) / math.log(40 / 4))
    assert disclosure["copied"] == pytest.approx(1)


def test_identifying_term_is_generalised_if_safe_and_otherwise_redacted(spark):
    rows = sorted(sanitise(make_documents_df(spark, PII_DOCUMENTS)).collect())
    assert rows[0].text == "Write to [REMOVED] the* at [EMAIL] about order 0."
    assert rows[0].spans == [
        (27, 41, "email"),
        (9, 14, "removed"),
        (15, 23, "generalised"),
    ]
    assert {row.text for row in rows[4:9]} == {
        "[REMOVED] [REMOVED] [REMOVED] at [EMAIL]"
    }
    assert [row.text for row in rows[9:]] == PII_DOCUMENTS[9:]


def test_sanitises_name_next_to_single_occurrence_email(spark):
    # The name and address are synthetic test data.
    texts = ["Please write to Quorin Thelwick, quorin@example.org", *PII_DOCUMENTS[9:]]
    first, *rest = sorted(sanitise(make_documents_df(spark, texts)).collect())
    assert first.text == "Please write to [REMOVED] the*, [EMAIL]"
    assert first.spans == [
        (33, 51, "email"),
        (16, 22, "removed"),
        (23, 31, "generalised"),
    ]
    assert [row.text for row in rest] == texts[1:]


def test_redacting_term_without_its_entity_requires_cooccurrence_in_distinct_texts(
    spark,
):
    # The names and addresses are synthetic test data.
    duplicate_texts = ["Quorin q@example.org"] * 60
    distinct_texts = [f"Zyxwa z@example.org{'!' * n}" for n in range(60)]
    texts = [
        "see Quorin",
        "see Zyxwa",
        *duplicate_texts,
        *distinct_texts,
        *["see"] * 400,
    ]
    rows = sorted(sanitise(make_documents_df(spark, texts)).collect())
    assert [row.text for row in rows[:3]] == [
        "see Quorin",
        "see [REMOVED]",
        "[REMOVED] [EMAIL]",
    ]


def test_disclosure_is_independent_of_distance_between_name_and_email(spark):
    # The names and addresses are synthetic test data.
    filler = "please write to the shop " * 40
    distant_texts = [f"Quorin {filler}{n} q@example.org" for n in range(4)]
    mixed_distance_texts = [
        f"Zyxwa {filler * (n == 0)}{n} z@example.org" for n in range(4)
    ]
    docs_df = make_documents_df(
        spark, [*distant_texts, *mixed_distance_texts, *PII_DOCUMENTS[9:]]
    )
    disclosure = dict(compute_term_disclosure(docs_df).collect())
    assert disclosure["zyxwa"] == disclosure["quorin"] == pytest.approx(1)
    rows = sorted(sanitise(docs_df).collect())
    assert [row.text.split()[0] for row in rows[:8]] == ["[REMOVED]"] * 8


def test_redacts_every_name_in_long_contact_list(spark):
    # The names and addresses are synthetic test data.
    contact_list = "\n".join(f"Name{n} box{n}@example.org" for n in range(5_000))
    first, *_ = sorted(
        sanitise(make_documents_df(spark, [contact_list, *PII_DOCUMENTS[9:]])).collect()
    )
    assert first.text.split("\n") == ["[REMOVED] [EMAIL]"] * 5_000


def test_disclosure_is_zero_for_entity_present_in_every_document(spark):
    assert set(
        dict(
            compute_term_disclosure(
                make_documents_df(spark, PII_DOCUMENTS[:4])
            ).collect()
        ).values()
    ) == {0}
