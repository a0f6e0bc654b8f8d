"""Column expressions to detect and normalise each kind of PII, and to generate and format its surrogates."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    concat,
    conv,
    format_string,
    greatest,
    instr,
    length,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    reverse,
    right,
    split,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from playmart.llm.person_names import (
    ALPHABETS,
    GENDERED_ENDINGS,
    GIVEN_NAMES,
    SHORT_TITLES,
    TITLES,
)

# Only digits and cased letters count as word characters: in Chinese or Thai, a mention has no spaces around it.
_WORD_START = r"(?<![\p{LC}\p{N}])"
_WORD_END = r"(?![\p{LC}\p{N}])"
_EMAIL_LOCAL_PART = "|".join(
    f"(?<!{char_class}){char_class}++"
    for char_class in (r"[\p{LC}\p{N}._%+-]", r"\p{Lo}")
)
_EMAIL = rf"(?:{_EMAIL_LOCAL_PART})@(?:[\p{{L}}\p{{N}}-]++\.){{1,8}}(?:\p{{LC}}{{2,}}|\p{{Lo}}{{2,}})"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IP = rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"
_CARD = r"(?<!\d\.)(?:(?:2[2-7]|35|4\d|5[1-5]|6\d)\d\d(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})"
_IBAN = r"[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?(?!\.\d)"
_SSN = r"\d{3}-\d\d-\d{4}"
_PHONE = (
    r"(?:\+\d{1,3}[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
    r"|\+\d{1,3}[ -]?(?:\(\d{1,4}\) ?)?\d(?:[ -]?\d){6,11}(?!\.\d)"
    r"|0[1-9]\d{1,3}[ /-]\d{3,4}[ -]?\d{4}"
    r"|0[1-9](?:[ .]\d\d){4}"
)
_NUMBER = rf"(?=[\d+(A-Z]){_WORD_START}(?:{_IBAN}|{_CARD}|{_IP}|{_SSN}|{_PHONE})(?!\d)"

_HEX = r"\p{XDigit}"
_IPV6_GROUP = rf"(?::{_HEX}{{1,4}})"
# An address of nearly all zeros, such as fe80::1, is the same in every network and identifies no one.
_NONZERO_HEX_LOOKAHEAD = r"(?=(?:[0:-]*+[1-9a-fA-F]){6})"
_IPV6 = rf"(?:[23]{_HEX}|[fF][c-eC-E]){_HEX}{{2}}{_NONZERO_HEX_LOOKAHEAD}(?:{_IPV6_GROUP}{{7}}|{_IPV6_GROUP}{{0,5}}:{_IPV6_GROUP}{{1,6}})"
# Require a letter and a digit: six all-digit pairs may be a timestamp, and all-letter pairs the broadcast address.
_MIXED_HEX_LOOKAHEAD = r"(?=[\d:-]{0,16}[a-fA-F])(?=[a-fA-F:-]{0,16}\d)"
_MAC = rf"(?<!{_WORD_START}{_HEX}{{2}}[:-]){_MIXED_HEX_LOOKAHEAD}{_HEX}{{2}}{_NONZERO_HEX_LOOKAHEAD}(?:[:-]{_HEX}{{2}}){{5}}(?!-{_HEX})"
_DEVICE_ADDRESS = rf"(?={_HEX}{{2,4}}+[:-]){_WORD_START}(?:{_IPV6}|{_MAC})(?!:*+\w)"

_NAME = rf"(?:[OD]')?\p{{Lu}}\p{{Ll}}++(?:\p{{Lu}}\p{{Ll}}++)?{_WORD_END}"
_TITLE = rf"(?:(?:{'|'.join(SHORT_TITLES)})\.?|{'|'.join(TITLES)}) "
_GIVEN_NAME = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_NEXT_NAME = rf"[ -](?:\p{{Lu}}\. )*+(?!{_TITLE}){_NAME}"
# Matches titles followed by a name, or a known given name followed by another. Group 2 is the full name without titles.
_PERSON = (
    rf"(?=\p{{Lu}}){_WORD_START}(?:(?:{_TITLE}){{1,3}}+|(?=({_GIVEN_NAME})(?! \1(?!\p{{L}})){_NEXT_NAME}))"
    rf"({_NAME}(?:{_NEXT_NAME})*+)"
)


@dataclass(frozen=True)
class EntityKind:
    """Detection and replacement rules for one kind of PII entity.

    `identify(mention)` normalises a mention to its canonical value. `invent(value, seed, slack)` generates
    a format-preserving surrogate, relaxing the format if `slack` is positive. `write(mention, value)`
    formats a value to match the mention. Kinds with check digits define `with_check(value)`, which
    recomputes them; a number with an invalid checksum is not treated as an entity.
    """

    pattern: str
    identify: Callable[[Column], Column]
    invent: Callable[[Column, Column, int], Column]
    write: Callable[[Column, Column], Column]
    with_check: Callable[[Column], Column] | None = None

    def matches(self, mention: Column) -> Column:
        matches_pattern = mention.rlike(f"^(?:{self.pattern})$")
        value = self.identify(mention)
        return (
            when(matches_pattern, self.with_check(value) == value)
            if self.with_check
            else matches_pattern
        )


def may_have_entities(text: Column) -> Column:
    """Return whether any pattern matches (false for null). Cheap prechecks usually skip all but the person regex."""
    has_match = (text.contains("@") & text.rlike(_EMAIL)) | (
        text.rlike(r"\d") & text.rlike(f"{_DEVICE_ADDRESS}|{_NUMBER}")
    )
    return coalesce(has_match | text.rlike(_PERSON), lit(False))


def build_mention_pattern(text: Column) -> Column:
    """Build a regex for all mentions in a text. Each word of a detected name matches anywhere in that text."""
    full_names = array_join(regexp_extract_all(text, lit(_PERSON), 2), " ")
    name_pattern = array_join(
        array_distinct(regexp_extract_all(full_names, lit(_NAME), 0)), "|"
    )
    prefix = rf"{_EMAIL}|{_DEVICE_ADDRESS}|{_NUMBER}|(?=\p{{Lu}}){_WORD_START}(?:"
    suffix = f"){_WORD_END}"
    return concat(lit(prefix), name_pattern, lit(suffix))


def classify_mention(mention: Column) -> Column:
    """Return the name of a mention's entity kind, or null for a number that fails validation."""
    return coalesce(
        *[when(kind.matches(mention), name) for name, kind in ENTITY_KINDS.items()]
    )


def dispatch_by_kind(
    kind_name: Column, build_expr: Callable[[EntityKind], Column]
) -> Column:
    """Select, for each row, the expression that `build_expr` returns for the kind named by `kind_name`."""
    return coalesce(
        *[
            when(kind_name == name, build_expr(kind))
            for name, kind in ENTITY_KINDS.items()
        ]
    )


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return array_join(transform(regexp_extract_all(text, lit("(?s)."), 0), func), "")


def _seeded_randint(
    seed: Column, index: Column, low: Column | int, high: Column | int
) -> Column:
    return pmod(xxhash64(seed, index), lit(high - low + 1)) + low


def _scramble(text: Column, seed: Column) -> Column:
    """Lowercase the text and replace each digit, vowel or consonant with a random one of the same class and script."""

    def replace_char(char: Column, index: Column) -> Column:
        alphabet = coalesce(
            *[
                when(char.rlike(pattern), letters)
                for pattern, letters in ALPHABETS.items()
            ]
        )
        return coalesce(
            substring(alphabet, _seeded_randint(seed, index, 1, length(alphabet)), 1),
            char,
        )

    return _map_characters(lower(text), replace_char)


def _scramble_keeping_suffix(
    suffix_pattern: str, text: Column, seed: Column, slack: int
) -> Column:
    """Prepend `slack` extra syllables and scramble everything except a suffix matching `suffix_pattern`."""
    stem = regexp_replace(text, suffix_pattern, "")
    padded_stem = concat(
        repeat(regexp_extract(stem, r"[\p{L}\p{N}]{1,2}", 0), slack), stem
    )
    return concat(_scramble(padded_stem, seed), regexp_extract(text, suffix_pattern, 0))


def _generate_email(value: Column, seed: Column, slack: int) -> Column:
    return _scramble_keeping_suffix(
        r"\.\p{L}+$", concat(lit("na" * slack), value), seed, 0
    )


def _generate_name(value: Column, seed: Column, slack: int) -> Column:
    return _scramble_keeping_suffix(
        rf"(?<=..)(?:{'|'.join(GENDERED_ENDINGS)})$", value, seed, slack
    )


def _generate_number(value: Column, seed: Column, slack: int) -> Column:
    """Generate a number with a first digit from 2 to 5, which is valid in both area codes and SSNs."""
    return concat(
        _seeded_randint(seed, lit(-1), 2, 5).cast("string"),
        _scramble(substr(value, lit(2)), seed),
    )


def _generate_ip(value: Column, seed: Column, slack: int) -> Column:
    def replace_octet(octet: Column, index: Column) -> Column:
        if slack:
            return _seeded_randint(seed, index, 1, 254)
        magnitude = length(octet) - 1
        return _seeded_randint(
            seed, index, lit([1, 10, 100])[magnitude], lit([9, 99, 223])[magnitude]
        )

    return array_join(
        transform(split(value, r"\."), replace_octet).cast("array<string>"), "."
    )


def _generate_device_address(value: Column, seed: Column, slack: int) -> Column:
    """Generate an IPv6 or MAC address, keeping the first group (the address type) and zeros (mentions may omit them)."""

    def replace_char(char: Column, index: Column) -> Column:
        same_class_digit = when(
            char <= "9", _seeded_randint(seed, index, 1, 9)
        ).otherwise(_seeded_randint(seed, index, 10, 15))
        replacement = lower(
            F.hex(_seeded_randint(seed, index, 1, 15) if slack else same_class_digit)
        )
        return when(char.isin("0", ":") | (index < instr(value, ":")), char).otherwise(
            replacement
        )

    return _map_characters(value, replace_char)


def _generate_card(value: Column, seed: Column, slack: int) -> Column:
    """Generate a card number, keeping the first two digits, which identify the card network."""
    return _with_luhn_check(
        concat(substring(value, 1, 2), _scramble(substr(value, lit(3)), seed))
    )


def _with_luhn_check(number: Column) -> Column:
    payload = regexp_replace(number, ".$", "")
    digits = regexp_extract_all(reverse(payload), lit(r"\d"), 0).cast("array<int>")
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(
        digits,
        lambda digit, index: when(index % 2 == 0, doubled[digit]).otherwise(digit),
    )
    return concat(
        payload,
        pmod(aggregate(terms, lit(0), lambda acc, term: acc - term), 10).cast("string"),
    )


def _generate_iban(value: Column, seed: Column, slack: int) -> Column:
    """Generate an IBAN, keeping the country code."""
    return _with_iban_check(
        concat(substring(value, 1, 4), upper(_scramble(substr(value, lit(5)), seed)))
    )


def _with_iban_check(number: Column) -> Column:
    country = substring(number, 1, 2)
    account = substr(number, lit(5))
    chars = regexp_extract_all(concat(account, country, lit("00")), lit("."), 0)
    remainder = aggregate(
        chars,
        lit(0),
        lambda acc, char: concat(acc.cast("string"), conv(char, 36, 10)).cast("int")
        % 97,
    )
    return concat(country, format_string("%02d", 98 - remainder), account)


def _strip_separators(mention: Column) -> Column:
    return regexp_replace(mention, "[^0-9A-Z]", "")


def _normalize_phone(mention: Column) -> Column:
    """Strip the country code, trunk prefix and separators from a phone number."""
    national = _strip_separators(regexp_replace(mention, r"^\+\d{1,3}(?=\D)", ""))
    return regexp_replace(right(national, lit(10)), "^0", "")


def _normalize_ipv6(mention: Column) -> Column:
    """Expand an IPv6 address to eight groups and strip leading zeros, leaving all-zero groups empty."""
    expansion = repeat(lit(":"), greatest(9 - regexp_count(mention, lit(":")), lit(2)))
    return regexp_replace(replace(lower(mention), lit("::"), expansion), ":0+", ":")


def _normalize_mac(mention: Column) -> Column:
    return translate(lower(mention), "-", ":")


def _restore_format(
    mention: Column, value: Column, bare: Callable[[Column], Column] = _strip_separators
) -> Column:
    """Overwrite the characters that `bare` retains with `value`, right-aligned, keeping separators and prefixes."""

    def replace_char(char: Column, index: Column) -> Column:
        offset_from_end = length(bare(substr(mention, index + 1)))
        should_replace = (bare(char) != "") & (offset_from_end <= length(value))
        return when(should_replace, substring(value, -offset_from_end, 1)).otherwise(
            char
        )

    return _map_characters(mention, replace_char)


def _restore_case(mention: Column, value: Column) -> Column:
    old_chars, new_chars = (
        regexp_extract_all(text, lit("."), 0) for text in (mention, value)
    )
    cased = zip_with(
        old_chars,
        new_chars,
        lambda old, new: when(old.rlike(r"\p{Lu}"), upper(new)).otherwise(new),
    )
    return array_join(cased, "")


def _restore_ipv6_format(mention: Column, value: Column) -> Column:
    def keep_nonzero_digits(text: Column) -> Column:
        return translate(text, "0:-", "")

    return _restore_case(
        mention,
        _restore_format(mention, keep_nonzero_digits(value), keep_nonzero_digits),
    )


ENTITY_KINDS = {
    "email": EntityKind(_EMAIL, lower, _generate_email, _restore_case),
    "iban": EntityKind(
        _IBAN, _strip_separators, _generate_iban, _restore_format, _with_iban_check
    ),
    "card": EntityKind(
        _CARD, _strip_separators, _generate_card, _restore_format, _with_luhn_check
    ),
    "ip": EntityKind(
        _IP, lambda mention: mention, _generate_ip, lambda mention, value: value
    ),
    "ipv6": EntityKind(
        _IPV6, _normalize_ipv6, _generate_device_address, _restore_ipv6_format
    ),
    "mac": EntityKind(
        _MAC, _normalize_mac, _generate_device_address, _restore_ipv6_format
    ),
    "ssn": EntityKind(_SSN, _strip_separators, _generate_number, _restore_format),
    "phone": EntityKind(_PHONE, _normalize_phone, _generate_number, _restore_format),
    "name": EntityKind(_NAME, lower, _generate_name, _restore_case),
}
