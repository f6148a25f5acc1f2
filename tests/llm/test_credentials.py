"""All credentials and addresses in these tests are fake."""

import random

from feedlake.llm.credentials import BASE_RULES, find_credentials, redact_credentials
from tests.llm.brute_force import find_basic_secrets
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted_by_id, documents

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "madeUp0/Secret1+madeUp2Secret3madeUp4xyz"


def detect_credential_kinds(spark, texts):
    rows = collect_sorted_by_id(find_credentials(documents(spark, texts)))
    return [[span["kind"] for span in row["credentials"]] for row in rows]


def test_base_rule_spans_match_regex_reference(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "Secret",
        "to\u212aen",
        "=",
        ": ",
        '"',
        "\n",
        " ",
        "\U0001f600",
    ]
    fragments += ["AKIA", "ABCDEF12", "abcdef0123456789", "x"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=60)) for _ in range(500)
    ]
    texts.append("é token=made-up-value " * 5000)
    detected = collect_sorted_by_id(
        find_credentials(documents(spark, texts), BASE_RULES), "credentials"
    )
    spans = [
        [(span["kind"], span["start"], span["end"]) for span in doc_spans]
        for doc_spans in detected
    ]
    assert spans == [find_basic_secrets(text) for text in texts]
    assert {kind for doc_spans in spans for kind, _, _ in doc_spans} == {
        "assign",
        "access",
        "hex",
    }


def test_weak_matches_require_nearby_complement_in_same_scope(spark):
    expected = {
        f"id {FAKE_ACCESS_KEY}\nkey {FAKE_SECRET_KEY}": ["access", "opaque"],
        f"{FAKE_SECRET_KEY} {FAKE_ACCESS_KEY}": ["opaque", "access"],
        f"{FAKE_ACCESS_KEY}{' ' * 200}{FAKE_SECRET_KEY}": ["access", "opaque"],
        f"{FAKE_ACCESS_KEY}{' ' * 201}{FAKE_SECRET_KEY}": ["access"],
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_SECRET_KEY}": ["access"],
        f"{FAKE_ACCESS_KEY}\n[other]\n{FAKE_SECRET_KEY}": ["access"],
        f"{FAKE_ACCESS_KEY} Donaudampfschifffahrtsgesellschaft": ["access"],
        "Server=db.example;Uid=ada;Pwd=tr0ub;": ["endpoint", "account", "password"],
        "user: ada\npassword: made-up-value": ["account", "assign"],
        "postgres://ada:madeup@db.example/x": ["userinfo"],
        f"pwd=tr0ub\n\nuser=ada https://example.org\n\n{FAKE_SECRET_KEY}": [],
    }
    assert detect_credential_kinds(spark, list(expected)) == list(expected.values())


def test_links_all_credentials_in_dense_duplicate_documents(spark):
    kinds = detect_credential_kinds(spark, ["user=ada pwd=tr0ub " * 2000] * 30)
    assert kinds == [["account", "password"] * 2000] * 30


def test_redaction_replaces_only_credential_values(spark):
    expected = {
        f'\ufeff\U0001f600 token = "{"ab12" * 10}"\ufeff é': '\ufeff\U0001f600 token = "#"\ufeff é',
        f"{FAKE_ACCESS_KEY} and {FAKE_SECRET_KEY}": "# and #",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    redacted_df = redact_credentials(documents(spark, list(expected)), "#")
    assert collect_sorted_by_id(redacted_df, "text") == list(expected.values())
