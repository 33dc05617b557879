"""Generate surrogate values with the same type, script, gender and format as the originals.

A surrogate is generated from an entity's *shape*, a template that describes its format but not its
content. The original value is therefore not needed for generation and never has to be stored.
"""

import hashlib
import hmac
import re
import string
import unicodedata
from collections.abc import Callable, Sequence
from itertools import count

from starvault.llm.entities import Mention, iban_check_digits, luhn_check_digit
from starvault.llm.names import NEUTRAL, SCRIPTS, detect_script

# After this many collisions, assume the shape is running out of values and generate longer surrogates.
FORMAT_PRESERVING_ATTEMPTS = 8

Chooser = Callable[[Sequence], object]

# Shapes use one private-use placeholder per pool. A character maps to the first pool that contains it.
_CHAR_POOLS = (
    string.digits,
    *(
        letters
        for script in SCRIPTS.values()
        for letters in (script.vowels, script.consonants)
    ),
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits[1:],
    "0123456789abcdef",
    "123456789abcdef",
)
_POOL_TO_PLACEHOLDER = {
    pool: chr(0xE000 + index) for index, pool in enumerate(_CHAR_POOLS)
}
_PLACEHOLDER_TO_POOL = {
    placeholder: pool for pool, placeholder in _POOL_TO_PLACEHOLDER.items()
}
# Letters of other scripts map to a placeholder for their block of 128 code points.
_ROW_MARKS, _ROW = 0xF0000, 128
_CHECK_DIGIT = "?"
_OCTETS_BY_WIDTH = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
# Entity kinds whose normalised values omit the separators found in the original text.
_KINDS_WITH_SEPARATORS = ("card", "iban", "phone", "ssn")


def hash_entity(key: bytes, kind: str, value: str) -> bytes:
    """Return an HMAC that identifies an entity. Guessed values cannot be verified without the key."""
    return hmac.digest(key, f"{kind}:{value}".encode(), "sha256")[:16]


def get_mention_shape(mention: Mention) -> str:
    """Return the format template shared by a mention and its surrogate.

    The shape preserves punctuation and character classes, an email's top-level domain, a card's
    network digit and check digit validity, and an IBAN's country code.
    """
    value = mention.value
    match mention.kind:
        case "name":
            return mention.sort
        case "email":
            address, _, tld = value.rpartition(".")
            return f"{_mask_value(address)}.{tld}"
        case "card":
            is_valid = luhn_check_digit(value[:-1]) == value[-1]
            return (
                value[0]
                + _mask_value(value[1:-1])
                + (_CHECK_DIGIT if is_valid else _mask_value(value[-1]))
            )
        case "iban":
            return value[:2] + _mask_value(value[2:])
        case "phone":
            return _POOL_TO_PLACEHOLDER[string.digits[1:]] + _mask_value(value[1:])
        case "ipv6":
            return re.sub(
                r"[1-9a-f](\w*)", lambda group: _hex_shape(len(group[0])), value
            )
        case "credential" if re.fullmatch("[0-9a-f]+", value):
            return _hex_shape(len(value))
    return _mask_value(value)


def _hex_shape(length: int) -> str:
    return _POOL_TO_PLACEHOLDER["123456789abcdef"] + _POOL_TO_PLACEHOLDER[
        "0123456789abcdef"
    ] * (length - 1)


def _mask_value(value: str) -> str:
    return "".join(
        _get_char_placeholder(char) if char.isalnum() else char for char in value
    )


def _get_char_placeholder(char: str) -> str:
    base_char = unicodedata.normalize("NFD", char)[0]
    script = SCRIPTS.get(detect_script(base_char))
    pool = next(
        (pool for pool in _CHAR_POOLS if base_char in pool),
        script and script.consonants,
    )
    return _POOL_TO_PLACEHOLDER[pool] if pool else chr(_ROW_MARKS + ord(char) // _ROW)


def draw_surrogate(
    key: bytes, entity: bytes, kind: str, shape: str, attempt: int
) -> str:
    """Generate the entity's deterministic candidate for ``attempt``, unpredictable without the key."""
    choose = _make_chooser(hmac.digest(key, b"draw %d " % attempt + entity, "sha256"))
    expansion = attempt // FORMAT_PRESERVING_ATTEMPTS
    if kind == "name":
        return _name(choose, *shape.split(), expansion)
    if kind == "ipv4":
        octet_ranges = [
            range(256) if expansion else _OCTETS_BY_WIDTH[len(octet)]
            for octet in shape.split(".")
        ]
        return ".".join(str(choose(options)) for options in octet_ranges)
    if expansion:
        shape = re.sub(
            "[\ue000-\ue0ff]", lambda match: match[0] * (1 + expansion), shape, count=1
        )
    value = "".join(choose(_pool(placeholder)) for placeholder in shape)
    if kind == "iban":
        return value[:2] + iban_check_digits(value[:2], value[4:]) + value[4:]
    return (
        value[:-1] + luhn_check_digit(value[:-1])
        if value.endswith(_CHECK_DIGIT)
        else value
    )


def _make_chooser(seed: bytes) -> Chooser:
    digests = (
        hashlib.blake2b(b"%d" % counter, digest_size=8, key=seed).digest()
        for counter in count()
    )
    return lambda options: options[int.from_bytes(next(digests)) % len(options)]


def _pool(placeholder: str) -> Sequence[str]:
    if ord(placeholder) < _ROW_MARKS:
        return _PLACEHOLDER_TO_POOL.get(placeholder, placeholder)
    block_start = (ord(placeholder) - _ROW_MARKS) * _ROW
    return [
        char
        for char in map(chr, range(block_start, block_start + _ROW))
        if char.isalnum()
    ]


def _name(
    choose: Chooser, name_part: str, script_name: str, gender: str, expansion: int
) -> str:
    """Build a name from syllables and a gender suffix, trying common names first for gendered given names."""
    script = SCRIPTS[script_name]
    if name_part == "given" and gender != NEUTRAL and not expansion:
        return choose(script.given_names[gender].split())
    endings = script.given_endings if name_part == "given" else script.surname_endings
    stem = "".join(
        choose(script.consonants) + choose(script.vowels)
        for _ in range(2 + expansion // 2)
    )
    return stem + choose(script.consonants) + choose(endings[gender].split())


def match_original_format(original: str, kind: str, surrogate: str) -> str:
    """Apply the original text's separators, casing and digit script to the surrogate."""
    if kind in _KINDS_WITH_SEPARATORS:
        chars = iter(surrogate.upper())
        formatted = [
            _match_digit_script(char, next(chars)) if char.isalnum() else char
            for char in original
        ]
        return "".join([*formatted, *chars])
    if kind == "credential":
        return surrogate
    if original.isupper():
        return surrogate.upper()
    if kind == "name":
        return surrogate.capitalize()
    upper_indices = {i for i, char in enumerate(original) if char.isupper()}
    return "".join(
        char.upper() if i in upper_indices else char for i, char in enumerate(surrogate)
    )


def _match_digit_script(old: str, new: str) -> str:
    return (
        chr(ord(old) - int(old) + int(new))
        if old.isdecimal() and new.isdecimal()
        else new
    )
