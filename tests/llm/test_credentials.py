"""Tests for secret scanning. All credentials here are fake and grant no access."""

from random import Random

from lendloom.llm.credentials import MAX_GAP, find_credentials
from lendloom.llm.jobs import BASE_KINDS
from tests.llm.brute_force import find_base_credential_spans
from tests.llm.corpora import make_corpus, edge_case_rows, generate_text

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_RANDOM_SECRET = "madeUpQ7xZ+2kLw9Rt/4VbN6cJh8Yg1FsE3oXi5P"
MAX_GAP_FILLER = " filler" * MAX_GAP

EXPECTED_KINDS = {
    f"{FAKE_ACCESS_KEY} {FAKE_RANDOM_SECRET}": ["access", "random"],
    f"{FAKE_RANDOM_SECRET} then {FAKE_ACCESS_KEY} at https://store.example.com": [
        "random",
        "access",
        "url",
    ],
    FAKE_RANDOM_SECRET: [],
    f"{FAKE_ACCESS_KEY}{MAX_GAP_FILLER} {FAKE_RANDOM_SECRET}": ["access"],
    f"[one]\nid {FAKE_ACCESS_KEY}\n[two]\n{FAKE_RANDOM_SECRET}": ["access"],
    f"{FAKE_ACCESS_KEY}\n---\n{FAKE_RANDOM_SECRET}": ["access"],
    "user: ann, host = db.example.com": [],
    "user: ann, host = db.example.com, pwd=mad3up": ["user", "host", "key"],
    "pwd=mad3up": [],
    "login=ann PASSWORD=madeup1": ["user", "assign"],
    "password = m!d3 for user=ann": ["passphrase", "user"],
    "postgres://ann:madeup@db.example.com/x": ["url", "url_password"],
    f"see https://example.com/{FAKE_RANDOM_SECRET}": [],
}


def test_weak_matches_require_nearby_complementary_match_in_same_scope(spark):
    results = find_credentials(make_corpus(spark, enumerate(EXPECTED_KINDS))).collect()
    assert {
        row.text: [finding.kind for finding in row.findings] for row in results
    } == EXPECTED_KINDS
    access_key, secret = next(row.findings for row in results if row.doc_id == 0)
    assert (access_key.linked_to, secret.linked_to, secret.strong) == (
        secret.start,
        0,
        False,
    )


def test_base_kinds_match_regex_reference(spark):
    fragments = [
        *"token Token PASSWD api_key apikey toKen ſecret : = = \" ' abc abcdef AKIA".split(),
        *(
            " ",
            " ",
            "\n",
            "\U0001f600",
            "é",
            FAKE_ACCESS_KEY,
            FAKE_ACCESS_KEY[:-1],
            "0123456789ab",
            "f" * 23,
        ),
    ]
    rng = Random(0)
    rows = [(i, "".join(rng.choices(fragments, k=40))) for i in range(400)]
    rows += [
        *edge_case_rows(),
        (0, f"{generate_text(0, 100_000)} token: token: abcdefg secret='madeup'"),
    ]
    results = (
        find_credentials(make_corpus(spark, rows)).select("text", "findings").collect()
    )
    assert len(results) == len(rows)
    for text, findings in results:
        spans = [
            (finding.kind, finding.start, finding.end)
            for finding in findings
            if finding.kind in BASE_KINDS
        ]
        assert spans == find_base_credential_spans(text)


def test_handles_many_findings_per_document_and_empty_corpus(spark):
    result_df = find_credentials(
        make_corpus(spark, [(1, "user=ann pwd=mad3up " * 20_000)])
    )
    assert result_df.selectExpr("size(findings)").first()[0] == 40_000
    assert find_credentials(make_corpus(spark, [])).collect() == []
