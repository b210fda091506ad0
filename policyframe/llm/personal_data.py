"""Personal data (PII) entity kinds, with their detection patterns, normalization rules and surrogate generators."""

import hashlib
import hmac
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from policyframe.llm.person_names import SCRIPTS, TITLES

# Latin, Greek and Cyrillic letters. Scripts written without spaces are excluded so they can be adjacent to a mention.
_LETTERS = r"a-zA-ZÀ-ӿ"
_WORD_CHARS = r"\wÀ-ӿ"
_START = rf"(?<![{_WORD_CHARS}])"
_END = rf"(?![{_WORD_CHARS}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_TITLE = f"(?:{'|'.join(TITLES)})"
_NAME_POOLS = [
    pool.split() for script in SCRIPTS for pool in (script.female, script.male)
]
_GIVEN_NAME = f"(?:{'|'.join(name for pool in _NAME_POOLS for name in pool)})"
_CAPITALISED = rf"(?!{_TITLE}{_END})(?:O'|Ma?c)?\p{{Lu}}\p{{Ll}}{{1,30}}(?:-\p{{Lu}}\p{{Ll}}{{1,30}})?"

# The first attempts preserve a value's exact format. Later ones relax it, in case all same-format values are taken.
_FORMAT_PRESERVING_ATTEMPTS = 3


@dataclass(frozen=True)
class SurrogateAttempt:
    """One attempt to generate a surrogate for ``value``. ``seed`` is a keyed hash of the kind, value and attempt."""

    value: Column
    seed: Column
    attempt: int
    key: bytes

    def number(self, salt: Column | str, upper_bound: Column | int) -> Column:
        """Return an integer in ``[0, upper_bound)``, derived deterministically from the seed and ``salt``."""
        return F.pmod(F.xxhash64(self.seed, F.lit(salt)), F.lit(upper_bound))

    def choice(self, salt: Column | str, options: Sequence[str]) -> Column:
        """Deterministically pick one of ``options``, which must not contain spaces."""
        return F.split(F.lit(" ".join(options)), " ")[self.number(salt, len(options))]

    def digits(self, salt: str, count: Column | int) -> Column:
        """Return a deterministic string of ``count`` decimal digits (at most 18)."""
        return F.right(
            F.lpad(self.number(salt, 10**18).cast("string"), 18, "0"), F.lit(count)
        )

    @property
    def growth(self) -> int:
        """How far this attempt may extend the value's format. Zero for format-preserving attempts."""
        return max(0, self.attempt + 1 - _FORMAT_PRESERVING_ATTEMPTS)


@dataclass(frozen=True)
class EntityKind:
    """A kind of PII. ``identity`` normalizes a mention, and ``render`` formats a surrogate to match the mention."""

    name: str
    pattern: str
    surrogate: Callable[[SurrogateAttempt], Column]
    identity: Callable[[Column], Column] = lambda mention: mention
    render: Callable[[Column, Column], Column] = lambda mention, surrogate: surrogate


def _generate_email(draw: SurrogateAttempt) -> Column:
    """Replace each vowel, consonant and digit with one of the same type and script. Keep punctuation and the TLD."""

    def replace_character(character: Column, index: Column) -> Column:
        result = F.when(character.rlike(r"\d"), draw.choice(index, string.digits))
        for script in SCRIPTS:
            result = result.when(
                F.lit(script.vowels).contains(character),
                draw.choice(index, script.vowels),
            )
            result = result.when(
                character.rlike(rf"\p{{Is{script.name}}}"),
                draw.choice(index, script.consonants),
            )
        return result.otherwise(character)

    without_tld = F.concat(
        F.lit("x" * draw.growth), F.regexp_replace(draw.value, r"[^.]+$", "")
    )
    return F.concat(
        _map_characters(without_tld, replace_character),
        F.substring_index(draw.value, ".", -1),
    )


def _generate_ip_address(draw: SurrogateAttempt) -> Column:
    """Generate an IPv4 address below the multicast range. Early attempts preserve each octet's digit count."""
    octets = []
    for index, upper_bound in enumerate((224, 256, 256, 255)):
        n_digits = F.length(F.split(draw.value, r"\.")[index])
        salt = f"part {index}"
        lower_bound = F.when(n_digits == 1, 1).when(n_digits == 2, 10).otherwise(100)
        same_length_octet = lower_bound + draw.number(
            salt, F.least(lower_bound * 10, F.lit(upper_bound)) - lower_bound
        )
        octets.append(
            1 + draw.number(salt, upper_bound - 1) if draw.growth else same_length_octet
        )
    return F.concat_ws(".", *octets)


def _generate_card_number(draw: SurrogateAttempt) -> Column:
    """Generate a card number with the same length and leading network digit, and a valid Luhn check digit."""
    payload = F.concat(
        F.left(draw.value, F.lit(1)), draw.digits("account", F.length(draw.value) - 2)
    )

    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, F.translate(digit, string.digits, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    values = F.transform(F.split(F.reverse(payload), ""), luhn_value)
    total = F.aggregate(values, F.lit(0), lambda acc, value: acc + value)
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def _generate_social_security_number(draw: SurrogateAttempt) -> Column:
    """Generate an SSN whose area, group and serial numbers are all in valid ranges."""
    parts = (
        1 + draw.number(salt, count)
        for salt, count in (("area", 665), ("group", 99), ("serial", 9999))
    )
    return F.format_string("%03d-%02d-%04d", *parts)


def _generate_phone_number(draw: SurrogateAttempt) -> Column:
    """Generate nine digits. The last seven never start with a dialing prefix (0 or 1)."""
    return F.concat(
        draw.digits("area", 2),
        (2 + draw.number("exchange", 8)).cast("string"),
        draw.digits("line", 6),
    )


def _generate_given_name(draw: SurrogateAttempt) -> Column:
    """Map a given name to another of the same script and gender, using a cyclic permutation derived from the key."""
    names, successors = [], []
    for pool in _NAME_POOLS:
        shuffled = sorted(
            pool, key=lambda name: hmac.digest(draw.key, name.encode(), hashlib.sha256)
        )
        names += shuffled
        successors += shuffled[1:] + shuffled[:1]
    return F.map_from_arrays(
        *(F.split(F.lit(" ".join(items)), " ") for items in (names, successors))
    )[draw.value]


def _generate_surname(draw: SurrogateAttempt) -> Column:
    """Generate a synthetic surname in the same script, with a suffix of the same gender where applicable."""
    candidates = []
    for script in SCRIPTS:
        letter_pools = (script.consonants, script.vowels) * (2 + draw.growth)
        letters = [
            draw.choice(f"letter {index}", options)
            for index, options in enumerate(letter_pools)
        ]
        endings = [
            F.when(
                draw.value.rlike(pattern), draw.choice("ending", replacements.split())
            )
            for pattern, replacements in script.endings.items()
        ]
        candidates.append(F.initcap(F.concat(*letters, F.coalesce(*endings))))
    cases = (
        F.when(draw.value.rlike(rf"^\p{{Is{script.name}}}"), name)
        for script, name in zip(SCRIPTS, candidates[:-1])
    )
    return F.coalesce(*cases, candidates[-1])


def _extract_digits(mention: Column) -> Column:
    return F.regexp_replace(mention, r"\D", "")


def _replace_trailing_digits(mention: Column, surrogate: Column) -> Column:
    """Replace the mention's trailing digits with the surrogate, preserving separators and any country code."""

    def replace_digit(character: Column, index: Column) -> Column:
        remaining_digits = F.length(_extract_digits(F.substr(mention, index + 1)))
        should_replace = character.between("0", "9") & (
            remaining_digits <= F.length(surrogate)
        )
        return F.when(
            should_replace, F.substr(surrogate, -remaining_digits, F.lit(1))
        ).otherwise(character)

    return _map_characters(mention, replace_digit)


def _match_case(mention: Column, surrogate: Column) -> Column:
    def copy_case(character: Column, index: Column) -> Column:
        original = F.substr(mention, index + 1, F.lit(1))
        return F.when(original == F.lower(original), character).otherwise(
            F.upper(character)
        )

    return _map_characters(surrogate, copy_case)


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return F.array_join(F.transform(F.split(text, ""), func), "")


GIVEN_NAME = EntityKind("given_name", _GIVEN_NAME, _generate_given_name)

_FORMATTED_KINDS = (
    EntityKind(
        "email",
        rf"[{_WORD_CHARS}][{_WORD_CHARS}.%+-]{{0,254}}+@(?:[{_WORD_CHARS}-]{{1,63}}\.){{1,8}}[{_LETTERS}]{{2,24}}",
        _generate_email,
        identity=F.lower,
        render=_match_case,
    ),
    EntityKind(
        "ip_address",
        rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
        _generate_ip_address,
    ),
    EntityKind(
        "card_number",
        r"(?=\d)(?<!\d\.)(?:\d{16}|\d{4}(?:[ -]\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})",
        _generate_card_number,
        identity=_extract_digits,
        render=_replace_trailing_digits,
    ),
    EntityKind(
        "social_security_number", r"\d{3}-\d\d-\d{4}", _generate_social_security_number
    ),
    EntityKind(
        "phone_number",
        r"(?=[\d+(])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\d){9,14})",
        _generate_phone_number,
        identity=lambda mention: F.right(_extract_digits(mention), F.lit(9)),
        render=_replace_trailing_digits,
    ),
)

# Order matters: a mention is classified as the first kind whose pattern fully matches it.
KINDS = (*_FORMATTED_KINDS, GIVEN_NAME, EntityKind("surname", ".+", _generate_surname))

_FORMATTED_PATTERN = "|".join(kind.pattern for kind in _FORMATTED_KINDS)

# A full name starts with a title or a known given name. The lookaheads let most words skip the long alternations.
_FULL_NAME = (
    rf"(?=[\p{{Lu}}{''.join(title[0] for title in TITLES if title.islower())}])"
    rf"(?:{_TITLE}\.? |(?=\S{{2,20}}+ \p{{Lu}})(?={_GIVEN_NAME} {_CAPITALISED}{_END}))"
    rf"({_CAPITALISED}(?: {_GIVEN_NAME}(?= ))?(?: {_CAPITALISED})?)"
)


def contains_personal_data(text: Column) -> Column:
    """Return whether the text contains any PII mention."""
    return text.rlike(f"{_START}(?:{_FORMATTED_PATTERN}|{_FULL_NAME}){_END}")


def mention_pattern(text: Column) -> Column:
    """Build a per-row regex that matches exactly the PII mentions in ``text``.

    A word is treated as a name throughout the text if it appears at least once in a full name or after a title.
    """
    full_names = F.regexp_extract_all(text, F.lit(f"{_START}{_FULL_NAME}{_END}"), 1)
    names = F.array_distinct(
        F.flatten(F.transform(full_names, lambda name: F.split(name, " ")))
    )
    # Sort descending so that a hyphenated name is tried before its first part.
    alternatives = F.concat_ws(
        "|", F.lit(_FORMATTED_PATTERN), F.sort_array(names, asc=False)
    )
    return F.concat(F.lit(f"{_START}(?:"), alternatives, F.lit(f"){_END}"))


def classify_mention(mention: Column) -> Column:
    """Return the name of the mention's entity kind."""
    return F.coalesce(
        *(F.when(mention.rlike(f"^(?:{kind.pattern})$"), kind.name) for kind in KINDS)
    )


def dispatch_by_kind(build_expr: Callable[[EntityKind], Column]) -> Column:
    """For each row, select the expression built for the entity kind named in its ``kind`` column."""
    return F.coalesce(
        *(F.when(F.col("kind") == kind.name, build_expr(kind)) for kind in KINDS)
    )
