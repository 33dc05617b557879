"""Detect personally identifiable information (PII) in a single text."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from starvault.llm.names import (
    GIVEN_NAMES,
    NEUTRAL,
    LOWERCASE_TITLES,
    TITLES,
    detect_script,
    infer_surname_gender,
)


class Mention(NamedTuple):
    """A PII span with code point offsets. ``value`` is the entity's canonical form.

    For names, ``sort`` holds the category: given name or surname, script and gender.
    """

    start: int
    end: int
    kind: str
    value: str
    sort: str = ""


def luhn_check_digit(digits: str) -> str:
    """Compute the Luhn check digit to append to a partial card number."""
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(digits))
    )
    return str(-sum(value - 9 * (value > 9) for value in weighted) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two check digits of an IBAN."""
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02d}"


def _extract_digits(text: str) -> str:
    return "".join(str(int(char)) for char in text if char.isdecimal())


def _parse_card(text: str) -> str | None:
    """Accept any 16-digit number, even if mistyped. Other lengths need a valid prefix and check digit."""
    digits = _extract_digits(text)
    is_valid = digits[0] in "3456" and luhn_check_digit(digits[:-1]) == digits[-1]
    return digits if len(digits) == 16 or is_valid else None


def _parse_iban(text: str) -> str | None:
    iban = text.replace(" ", "").lower()
    return iban if iban_check_digits(iban[:2], iban[4:]) == iban[2:4] else None


def _parse_ipv4(text: str) -> str | None:
    octets = [int(octet) for octet in text.split(".")]
    return ".".join(map(str, octets)) if max(octets) < 256 else None


def _parse_ipv6(text: str) -> str | None:
    try:
        return (
            ipaddress.IPv6Address(text).compressed
            if re.search(r"\d", text) and len(text) > 6
            else None
        )
    except ValueError:
        return None


def _parse_phone(text: str) -> str | None:
    return _extract_digits(text) if 7 <= len(_extract_digits(text)) <= 13 else None


class _EntityRule(NamedTuple):
    """A regex rule for detecting one entity type.

    ``value`` normalises the captured group, or returns None if it is invalid. ``cue`` is a
    prefilter pattern that must occur in every match.
    """

    kind: str
    cue: str
    pattern: str
    value: Callable[[str], str | None]


_CREDENTIAL_PATTERN = r"""(?ai)(?:passw(?:or)?d|secret|token|api_?key)["']? *[:=] *["']?((?=[\w+/=-]{0,40}\d)[\w+/=-]{8,})"""
_CARD_PATTERN = (
    r"(?<![\w+])(\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)"
)
# North American numbers, then other regions, each with and without a country code. Only the
# national number is captured, so both formats resolve to the same entity.
_PHONE_PATTERNS = (
    r"(?:\+1[ .-]?|\b1-)(\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4})(?!\d)",
    r"(?<![\w-])((?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4})(?!\d)",
    r"\+(?:[2-9]\d{0,2}[ .-]|[2-9]\d)(?:\(0\) ?)?((?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){5,11})(?!\d)",
    r"(?<![\w.,/-])0([1-9](?:[ .]\d\d){4}|[1-9]\d{1,3}[ /-]\d{3,4} ?\d{3,4})(?!\d)",
)
# For matches with the same start offset, the longest takes precedence. Rule order breaks ties.
_RULES = (
    _EntityRule(
        "email",
        "@",
        r"(?<![\w.+-])[.+-]*+(\w[\w.+-]*+@(?:[\w-]++\.)+[^\W\d_]{2,})",
        str.lower,
    ),
    _EntityRule("credential", "[:=]", _CREDENTIAL_PATTERN, str),
    _EntityRule(
        "iban",
        r"\d",
        r"(?a)\b([A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?)\b",
        _parse_iban,
    ),
    _EntityRule("card", r"\d", _CARD_PATTERN, _parse_card),
    _EntityRule(
        "ipv4", r"\d", r"(?<!\d\.)\b(\d{1,3}(?:\.\d{1,3}){3})(?!\w|\.\d)", _parse_ipv4
    ),
    _EntityRule(
        "ipv6",
        ":",
        r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?![\w:])",
        _parse_ipv6,
    ),
    _EntityRule(
        "ssn", r"\d", r"(?<![\w-])(\d{3}-\d\d-\d{4})(?![\w-])", _extract_digits
    ),
    *(
        _EntityRule("phone", r"\d", pattern, _parse_phone)
        for pattern in _PHONE_PATTERNS
    ),
)
_CUES = {rule.cue for rule in _RULES}

_UPPER = "A-ZÀ-ÖØ-ÞŁŠŽČА-ЯЁΑ-ΡΣ-ΩΆΈΉΊΌΎΏ"
_LOWER = "a-zß-öø-ÿā-žа-яёά-ώ"
_NAME_WORD = re.compile(
    rf"[{_UPPER}](?<!\w.)(?:'[{_UPPER}])?[{_UPPER}{_LOWER}]++(?!\w)"
)
_NAME_SEQUENCE = re.compile(
    rf"\.? {_NAME_WORD.pattern}(?:[ -]{_NAME_WORD.pattern}){{0,2}}"
)
_NAME_CUES = frozenset(
    spelling
    for word in (*GIVEN_NAMES, *TITLES)
    for spelling in (word.capitalize(), word.upper())
)
_LOWERCASE_TITLE = re.compile(rf"\b(?:{'|'.join(LOWERCASE_TITLES)})\b")


def find_mentions(text: str) -> list[Mention]:
    """Return the non-overlapping PII mentions in a text, ordered by position."""
    matched_cues = {cue for cue in _CUES if re.search(cue, text)}
    rule_mentions = [
        Mention(*match.span(1), rule.kind, value)
        for rule in _RULES
        if rule.cue in matched_cues
        for match in re.finditer(rule.pattern, text)
        if (value := rule.value(match[1]))
    ]
    mentions: list[Mention] = []
    for mention in sorted(
        [*rule_mentions, *_find_name_mentions(text)], key=lambda m: (m.start, -m.end)
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Yield all occurrences of each part of a name that follows a title or starts with a known given name."""
    has_lowercase_title = any(title in text for title in LOWERCASE_TITLES)
    if not has_lowercase_title and _NAME_CUES.isdisjoint(_NAME_WORD.findall(text)):
        return
    words = list(_NAME_WORD.finditer(text))
    categories: dict[str, str] = {}
    for word in [
        *(word for word in words if word[0] in _NAME_CUES),
        *_LOWERCASE_TITLE.finditer(text),
    ]:
        cue, sequence = word[0].lower(), _NAME_SEQUENCE.match(text, word.end())
        if sequence and (cue in TITLES or sequence[0].startswith(" ")):
            parts = [cue] * (cue not in TITLES) + [
                part.lower() for part in _NAME_WORD.findall(sequence[0])
            ]
            for part, category in _classify_name_parts(parts, TITLES.get(cue, NEUTRAL)):
                categories.setdefault(part, category)
    for word in words:
        if category := categories.get(word[0].lower()):
            yield Mention(*word.span(), "name", word[0].lower(), category)


def _classify_name_parts(
    parts: list[str], title_gender: str
) -> Iterator[tuple[str, str]]:
    for index, part in enumerate(parts):
        if part in TITLES:
            return
        if part in GIVEN_NAMES or (index == 0 and len(parts) > 1):
            yield part, f"given {detect_script(part[0])} {GIVEN_NAMES.get(part, title_gender)}"
        else:
            yield part, f"surname {detect_script(part[0])} {infer_surname_gender(part)}"
