"""Test secret detection and classification by repository and owner counts. All keys are fake."""

import hashlib
import random
import re
from policyframe.llm.credentials import scan_secrets
from tests.llm.corpus import Doc, make_corpus_df, count_occurrences

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]


def make_fake_key(seed):
    return "".join(
        random.Random(seed).choices("ghjkmnpqrstuvwxyzGHJKMNPQRSTUVWXYZ", k=24)
    )


def reference_spans(text):
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [formatted_span for _, _, formatted_span in sorted(spans)]


def test_reports_offsets_of_secret_and_full_match(spark):
    # These credentials are fake.
    key, password = make_fake_key(1), make_fake_key(2)
    text = f"é secret: '{key}' db://jo:{password}@host"
    [(_, secrets)] = scan_secrets(
        make_corpus_df(spark, [Doc(1, text)]), "doc_id", "source"
    ).collect()
    assert [
        (text[secret.start : secret.end], text[secret.match_start : secret.match_end])
        for secret in secrets
    ] == [
        (key, f"secret: '{key}"),
        (password, f"://jo:{password}@"),
    ]


def test_distinguishes_examples_from_live_credentials_by_ownership(at_scale):
    cases = {
        ("example", 30, 30): [(f"owner{i}", "app") for i in range(30)],
        ("example", 10, 2): [(f"owner{i % 2}", f"fork{i}") for i in range(10)],
        ("live", 25, 1): [("owner0", f"service{i}") for i in range(25)] * 2,
        ("shared", 2, 2): [("owner0", "app"), ("owner1", "app")],
        ("live", 0, 0): [(None, None)],
    }
    docs = [
        Doc(doc_id, f"api_key = {make_fake_key(doc_id)}", lang=repository, source=owner)
        for doc_id, locations in enumerate(cases.values())
        for owner, repository in locations
    ]
    docs += [Doc(8, "password: your_password_here"), Doc(9, "secret=zzzzzzzzzzzzzzzz")]
    secrets_df = scan_secrets(
        make_corpus_df(at_scale, docs), "lang", "source"
    ).selectExpr("doc_id", "inline(secrets)")

    expected = {
        (doc_id, *classification): len(locations)
        for doc_id, (classification, locations) in enumerate(cases.items())
    }
    expected |= {(8, "placeholder", 1, 1): 1, (9, "placeholder", 1, 1): 1}
    assert (
        count_occurrences(secrets_df, "doc_id", "verdict", "repositories", "owners")
        == expected
    )


def test_detects_extended_formats_without_exposing_plaintext(spark):
    values = {
        "vendor": f"ghp_{make_fake_key(1)}",
        "bearer": make_fake_key(2),
        "url_password": make_fake_key(3),
        "private_key": f"{make_fake_key(4) * 2}\n{make_fake_key(5)}==",
    }
    text = "é {vendor} Bearer {bearer} db://jo:{url_password}@host -----BEGIN PRIVATE KEY-----\n{private_key}\n-----END"
    text = text.format(**values)
    [(_, secrets)] = scan_secrets(
        make_corpus_df(spark, [Doc(1, text)]), "doc_id", "source"
    ).collect()
    assert {
        secret.kind: text[secret.start : secret.end] for secret in secrets
    } == values
    assert {secret.verdict for secret in secrets} == {"live"}
    assert not any(value in str(secrets) for value in values.values())
