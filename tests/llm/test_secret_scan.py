"""Tests for pattern-based and assignment-based secret detection. All credentials here are fake."""

import hashlib
import random
import re

import pytest

from staylens.llm import queries, secret_scan
from staylens.llm.assignments import read_assignments
from tests.llm.corpora import index_by_doc_id, documents

# Maps each synthetic text to its expected (secret literal, sensitive target name) pairs.
ASSIGNMENT_CASES = {
    'DB_PASSWORD = "c0rrect!horse"': [("c0rrect!horse", "DB_PASSWORD")],
    "const clientSecret: string = `Zq8#pLm2@x`;": [("Zq8#pLm2@x", "clientSecret")],
    '{"user": "ann", "api-key": "k9!Qz7\\"Lp"}': [('k9!Qz7\\"Lp', "api-key")],
    "settings['pwd'] = b'Tr0ub4dor&3'": [("Tr0ub4dor&3", "pwd")],
    "db:\n  passphrase: s3cr3t#Phr4se\n  port: 5432": [("s3cr3t#Phr4se", "passphrase")],
    "'auth' => 'Qw7!Zx9@Lm3#Rt5$'": [("Qw7!Zx9@Lm3#Rt5$", "auth")],
    "login --password Hunter2!x --verbose": [("Hunter2!x", "password")],
    "<password>Hunter2!x</password>": [("Hunter2!x", "password")],
    "Note: pwd = 'Hunter2!xyz'": [("Hunter2!xyz", "pwd")],
    'a = "Zk3!9Qp@L1"\nb = a\nprivate_key = b': [("Zk3!9Qp@L1", "private_key")],
    'x = "Zk3!9"\ny = "Qp@L1"\npwd = x + y': [("Zk3!9", "pwd"), ("Qp@L1", "pwd")],
    'P=Zk3!9\nexport PWD="${P}Qp@L1"': [("Zk3!9", "PWD"), ("Qp@L1", "PWD")],
    'a = "Old!9Qp@L1"\na = "New!8Rs@M2"\npwd = a': [("New!8Rs@M2", "pwd")],
    'a = "Zk3!9Qp@L1"\npwd = a\npassphrase = a': [("Zk3!9Qp@L1", "passphrase")],
    '\U0001f9ea é pwd = "Zk3!9Qp@L1"': [("Zk3!9Qp@L1", "pwd")],
    'a = "Zk3!9Qp@L1"\na = ask()\npwd = a': [],
    'greeting = "Zk3!9Qp@L1"  # no key': [],
    'password_file = "/etc/app/pw1"': [],
    'password = "${FROM_THE_VAULT}"': [],
    'password = "changeme"': [],
    "password = read_password()": [],
    "if password == 'Zk3!9Qp@L1':": [],
    "The secret: nobody knows.": [],
    "tokenizer = 'Zk3!9Qp@L1'; compass = 'Zk3!9Qp@L1'": [],
}


def reference_base_spans(text: str) -> str:
    """Return the expected base spans using a simple regex reference implementation."""
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        *(
            ("assign", m)
            for m in re.finditer(assign_pattern, text, re.I | re.A)
            if len(m[2]) >= 8
        ),
        *(("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32),
    ]
    matches.sort(key=lambda span: span[1].start())
    return ",".join(f"{kind}:{match.start()}:{match.end()}" for kind, match in matches)


def test_reports_literals_that_propagate_to_sensitive_names(spark):
    for row in index_by_doc_id(
        secret_scan.find_secrets(documents(spark, ASSIGNMENT_CASES))
    ).values():
        text = row["text"]
        literals = [span for span in row["secrets"] if span["kind"] == "literal"]
        actual = [
            (text[span["start"] : span["end"]], span["target"]) for span in literals
        ]
        assert actual == ASSIGNMENT_CASES[text], text


def test_evaluates_long_and_concatenated_values_in_full(spark):
    concat_chain = 'a = "0"\n' + "".join(f'a = a + "{i}"\n' for i in range(1, 20_000))
    expected_counts = {
        f"{concat_chain}pwd = a": 20_000,
        concat_chain.replace("a", "pwd"): 20_000,
        'a = "Zk3!9"\n' + "a = a + a\n" * 5_000 + "pwd = a": 1,
        'a = "z"\n' + "a = a + a\n" * 5_000 + "pwd = a": 0,
        f'pwd = "{"0" * 1_000}Zk3!9Qp@L1"': 1,
        f'pwd = "{"0" * 1_000}"': 0,
    }
    rows = index_by_doc_id(secret_scan.find_secrets(documents(spark, expected_counts)))
    actual = [
        sum(span["kind"] == "literal" for span in rows[i]["secrets"])
        for i in sorted(rows)
    ]
    assert actual == list(expected_counts.values())


def test_base_spans_match_reference_regardless_of_literal_spans(spark):
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "toKen",
        "AKIA",
        "AB12CD",
        "0123456789abcdef",
        "é",
    ]
    rng, fragments = random.Random(0), [
        *fragments,
        *"\"' =:=\n\U0001f9ea",
        "Password=",
        "a",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(3_000)
    ]
    scanned_df = secret_scan.find_secrets(documents(spark, texts))
    rows = scanned_df.select(
        "text", secret_scan.format_spans(scanned_df.secrets)
    ).collect()
    assert all(any(kind in spans for _, spans in rows) for kind in secret_scan.KINDS)
    for text, spans in rows:
        base_spans = [
            span for span in spans.split(",") if not span.startswith("literal")
        ]
        assert ",".join(base_spans) == reference_base_spans(text), repr(text)


def test_query_counts_and_hashes_base_spans(spark, odd_corpus, odd_texts):
    rows = index_by_doc_id(queries.secret_spans(spark, odd_corpus))
    assert rows.keys() == odd_texts.keys() and any(
        row["n_hex"] for row in rows.values()
    )
    for doc_id, row in rows.items():
        spans = reference_base_spans(odd_texts[doc_id])
        assert row["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == spans.count(kind) for kind in secret_scan.BASE_KINDS
        )


def test_redacts_overlapping_secrets_with_single_mask(spark):
    docs = documents(spark, [f'é token = "{"a1" * 20}" and pwd: Zk3!9Qp@L1 end', None])
    redacted = (
        secret_scan.find_secrets(docs).select(secret_scan.redacted_text("#")).collect()
    )
    assert sorted(row[0] for row in redacted) == ["", 'é #" and pwd: # end']


@pytest.mark.parametrize(
    "piece",
    [
        "a = a + a\n",
        "a=",
        "a",
        "a: ",
        '"',
        'a="""',
        "<",
        "a = 'x' + ",
        "- ",
        "a = 'x' 'y' ",
    ],
)
def test_parsing_work_is_bounded_on_adversarial_repetition(piece):
    literal_counts = [
        len(assignment.literals)
        for assignment in read_assignments('a = "x"\n' + piece * 20_000)
    ]
    assert sum(literal_counts) < 200 * 20_000
