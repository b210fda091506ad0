"""Tests that PII surrogates preserve type, format, script, gender and entity consistency. All PII is synthetic."""

import hashlib
import hmac
import ipaddress
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from policyframe.llm import surrogates
from policyframe.llm.person_names import SCRIPTS
from tests.building import make_df_from_columns
from tests.comparing import collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    Doc,
    make_corpus_df,
    make_docs,
    count_occurrences,
)

FORMATTED = [
    "jo.quill+7@mail3.example.com",
    "Jo.Quill+7@Mail3.Example.com",
    "+1 (555) 555-0142",
    "555.555.0142",
    "+44 20 7946 0958",
    "4000123412341234",
    "4000-1234-1234-1234",
    "3700 123456 12345",
    "203.0.113.45",
    "078-05-1120",
]
NAMES = [
    "Maria Quill",
    "John Quill",
    "Анна Петрова",
    "Иван Петров",
    "Ελένη Νικολάου",
    "Νίκος Παππάς",
]
STORY = "Dr. Maria Quill met Mr. O'Yarrow. Quill's hat pleased O'Yarrow, said Maria. Write to Maria.Quill@example.org."
TRAILING_PII_TEXT = f"{LONG_TEXT} 联系émile@example.org。"
NON_PII_TEXT = "Version 1.2.3.4.5 of 2024-01-15 gives 3.1415926535897932 to Maria and 999.1.1.1 @home, says The Times."
TEXTS = [*FORMATTED, *NAMES, STORY, TRAILING_PII_TEXT, NON_PII_TEXT]


def shape(text):
    return [
        unicodedata.category(character) if character.isalnum() else character
        for character in text
    ]


def digits(text):
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def result(at_scale):
    docs_df = make_corpus_df(
        at_scale, [*make_docs(TEXTS), *[Doc(None, FORMATTED[0])] * 30, *EDGE_CASE_DOCS]
    )
    return surrogates.replace_personal_data(docs_df, "test key")


@pytest.fixture(scope="module")
def replaced(result):
    texts_by_id = dict(collect_rows(result.select("doc_id", "text")))
    return {original: texts_by_id[doc_id] for doc_id, original in enumerate(TEXTS)}


@pytest.mark.parametrize("original", FORMATTED)
def test_surrogate_changes_value_and_preserves_format(replaced, original):
    assert replaced[original] != original and shape(replaced[original]) == shape(
        original
    )


def test_surrogates_are_valid_values_of_their_type(replaced):
    assert not ipaddress.ip_address(replaced["203.0.113.45"]).is_multicast
    assert replaced["+44 20 7946 0958"].startswith("+44 ")
    for card in ("4000123412341234", "3700 123456 12345"):
        reversed_digits = map(int, reversed(digits(replaced[card])))
        assert (
            sum(
                sum(divmod(digit * (1 + index % 2), 10))
                for index, digit in enumerate(reversed_digits)
            )
            % 10
            == 0
        )
        assert replaced[card][0] == card[0]


def test_format_variants_map_to_same_surrogate(replaced):
    assert replaced[FORMATTED[0]] == replaced[FORMATTED[1]].lower()
    assert digits(replaced["+1 (555) 555-0142"]) == "1" + digits(
        replaced["555.555.0142"]
    )
    assert replaced["4000123412341234"] == digits(replaced["4000-1234-1234-1234"])


@pytest.mark.parametrize("name", NAMES)
def test_name_surrogate_preserves_script_and_gender(replaced, name):
    (given, surname), (new_given, new_surname) = name.split(), replaced[name].split()
    assert new_given != given and new_surname != surname and new_surname.istitle()
    assert any(
        {given, new_given} <= set(pool.split())
        for script in SCRIPTS
        for pool in (script.female, script.male)
    )
    assert (
        len({unicodedata.name(letter).split()[0] for letter in surname + new_surname})
        == 1
    )
    assert [new_surname.endswith(suffix) for suffix in (("а", "я"), "ς")] == [
        surname.endswith(suffix) for suffix in ("а", "ς")
    ]


def test_person_mentions_are_consistent_with_full_name_surrogate(replaced):
    given, surname = replaced["Maria Quill"].split()
    assert replaced["John Quill"].endswith(surname) and not re.search(
        "Maria|Quill|Yarrow", replaced[STORY]
    )
    story_pattern = rf"Dr\. {given} {surname} met Mr\. (\w+)\. {surname}'s hat pleased \1, said {given}\."
    assert re.fullmatch(rf"{story_pattern} Write to \S+@\w+\.org\.", replaced[STORY])


def test_non_pii_content_is_unchanged(spark, result, replaced):
    assert replaced[NON_PII_TEXT] == NON_PII_TEXT
    assert re.fullmatch(
        r" 联系[a-z]{5}@[a-z]{7}\.org。",
        replaced[TRAILING_PII_TEXT].removeprefix(LONG_TEXT),
    )
    unchanged_rows = count_occurrences(
        result.filter("n_replaced = 0").drop("n_replaced")
    )
    assert unchanged_rows == count_occurrences(
        make_corpus_df(spark, [Doc(len(TEXTS) - 1, NON_PII_TEXT), *EDGE_CASE_DOCS])
    )
    assert (
        count_occurrences(result, "doc_id", "text", "n_replaced")[
            None, replaced[FORMATTED[0]], 1
        ]
        == 30
    )


def collision_prone_addresses(spark):
    """Return a quarter of all IP addresses in this format, so hundreds of first-attempt surrogates collide."""
    addresses = [
        f"{a}.{b}.{c}.{d}"
        for a in (1, 2)
        for b in range(1, 10)
        for c in range(1, 10)
        for d in range(1, 10)
    ]
    return make_df_from_columns(
        spark, kind=["ip_address"] * len(addresses), value=addresses
    )


def test_collision_resolution_keeps_surrogates_unique(spark):
    surrogate_map = dict(
        collect_rows(
            surrogates.assign_surrogates(
                collision_prone_addresses(spark), "test key"
            ).drop("kind")
        )
    )
    assert len(set(surrogate_map.values())) == len(surrogate_map) == 2 * 9**3
    assert not set(surrogate_map.values()) & set(surrogate_map)


def test_raises_when_attempts_are_exhausted(spark):
    with pytest.raises(RuntimeError, match="ip_address"):
        surrogates.assign_surrogates(
            collision_prone_addresses(spark), "test key", most_attempts=1
        )


def test_surrogates_are_deterministic_per_key(spark, replaced):
    entity_df = make_df_from_columns(spark, kind=["email"], value=[FORMATTED[0]])
    with_same_key, with_other_key = (
        surrogates.assign_surrogates(entity_df, key).first().surrogate
        for key in ("test key", "other key")
    )
    assert with_same_key == replaced[FORMATTED[0]] != with_other_key
    with pytest.raises(ValueError, match="key"):
        surrogates.assign_surrogates(entity_df, "")


@pytest.mark.parametrize("key", [b"short", b"long" * 20])
def test_hmac_sha256_matches_standard_library(spark, key):
    [(digest,)] = collect_rows(
        spark.range(1).select(surrogates.hmac_sha256(key, F.lit("é")))
    )
    assert digest == hmac.digest(key, "é".encode(), hashlib.sha256)
