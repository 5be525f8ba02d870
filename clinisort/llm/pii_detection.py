"""Detect PII and credentials in a single text."""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

from clinisort.llm.person_names import GENDERS, TITLES, UNKNOWN

_SECRET_NAMES = "(?i:password|passwd|secret|token|api[_-]?key)"
_KEY_PREFIXES = "AKIA|ASIA|ghp_"
_PHONE_PATTERN = (
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,11}"
)
# Earlier alternatives take precedence at the same position. Each kind's named group captures the span to replace.
_ENTITY_PATTERN = re.compile(
    r"(?<![\w+])(?:"
    r"(?P<email>[\w.%+-]{1,64}+@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})"
    rf"|(?:{_KEY_PREFIXES})(?P<access_key>[0-9A-Za-z]{{16,}})"
    rf"|(?:[^\W_]{{1,24}}+_){{0,4}}{_SECRET_NAMES}[\"']? ?(?:= ?[\"']?|: ?[\"']|: ?(?=\S*\d))"
    r"(?P<secret>[^\s\"'&;,]{5,}\w)"
    r"|(?P<iban>[A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?)"
    r"|(?P<card>[2-6]\d{12,18}|[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{5})"
    r"|(?P<ssn>\d{3}-\d\d-\d{4})"
    r"|(?<!\d\.)(?P<ipv4>\d{1,3}(?:\.\d{1,3}){3})(?!\.\d)"
    rf"|(?P<phone>{_PHONE_PATTERN})"
    r"|(?P<ipv6>[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){1,7})"
    r")(?!\w)"
)
# Valid card number prefixes and lengths for each card network.
_CARD_PATTERN = re.compile(
    r"4(?:\d{12}|\d{15}|\d{18})|(?:5[1-5]|2[2-7]|35|6[0245])\d{14}|3[47]\d{13}|3[068]\d{12}"
)
_WORD_PATTERN = re.compile(r"[^\W\d_]+(?:(?:-|['’](?!s\b))[^\W\d_]+)*")
# A cheaper prefilter that matches every text containing an entity.
PII_PREFILTER_PATTERN = "|".join(
    [
        r"@|\p{Nd}[\p{Nd} ().-]{6}|[A-Z]{2}\p{Nd}{2}|[0-9A-Fa-f]{4}:",
        _KEY_PREFIXES,
        rf"{_SECRET_NAMES}[\"']? ?[=:]",
        rf"(?:{'|'.join([*GENDERS, *TITLES])})[. ]",
    ]
)

# Number of trailing digits that identify a phone number; a preceding country code is preserved.
_NATIONAL_DIGITS = 10


class Mention(NamedTuple):
    """A code point span. Mentions with the same ``kind`` and ``value`` are one entity, regardless of formatting."""

    start: int
    end: int
    kind: str
    value: str
    gender: str = UNKNOWN


def find_mentions(text: str) -> list[Mention]:
    """Return non-overlapping PII mentions ordered by position."""
    pattern_mentions = [
        mention
        for match in _ENTITY_PATTERN.finditer(text)
        if (mention := _validate_match(match))
    ]
    mentions = []
    for mention in sorted(
        [*pattern_mentions, *_find_person_names(text)],
        key=lambda mention: (mention.start, -mention.end),
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a card number with a valid check digit."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for an IBAN with valid check digits."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _validate_match(match: re.Match) -> Mention | None:
    kind = match.lastgroup
    value = match[kind]
    if kind in ("card", "iban", "phone", "ssn"):
        value = re.sub(r"\W", "", value)
    if kind == "phone":
        value = value[
            -min(_NATIONAL_DIGITS, len(value) - match[kind].startswith("+")) :
        ]
    elif kind == "email":
        value = value.lower()
    elif kind in ("ipv4", "ipv6"):
        try:
            value = str(ipaddress.ip_address(value))
        except ValueError:
            return None
    elif kind == "card" and (
        luhn_remainder(value) or not _CARD_PATTERN.fullmatch(value)
    ):
        return None
    elif kind == "iban" and iban_remainder(value) != 1:
        return None
    return Mention(*match.span(kind), kind, value)


def _find_person_names(text: str) -> Iterator[Mention]:
    """Find names that follow a title or start with a known given name, and yield each capitalised use of their parts."""
    vocabulary = set(_WORD_PATTERN.findall(text))
    if vocabulary.isdisjoint(GENDERS) and vocabulary.isdisjoint(TITLES):
        return
    words = list(_WORD_PATTERN.finditer(text))
    name_parts = {}
    for i, word in enumerate(words):
        if word[0] in TITLES:
            name = _capitalised_after(text, words, i, gaps=(" ", ". "))
        elif word[0] in GENDERS and (
            following_parts := _capitalised_after(text, words, i, gaps=(" ",))
        ):
            name = [word[0], *following_parts]
        else:
            continue
        for given_name in name[:-1]:
            name_parts.setdefault(
                given_name.lower(),
                ("given_name", GENDERS.get(given_name) or TITLES.get(word[0], UNKNOWN)),
            )
        for family_name in name[-1:]:
            name_parts.setdefault(family_name.lower(), ("family_name", UNKNOWN))
    for word in words:
        if word[0][0].isupper() and (part := name_parts.get(word[0].lower())):
            yield Mention(*word.span(), part[0], word[0].lower(), part[1])


def _capitalised_after(
    text: str, words: list[re.Match], index: int, gaps: tuple[str, ...]
) -> list[str]:
    """Return up to two capitalised name parts that directly follow the word at ``index``."""
    name = []
    for previous, word in zip(words[index : index + 2], words[index + 1 : index + 3]):
        is_name = (
            word[0][0].isupper() and not word[0].isupper() and word[0] not in TITLES
        )
        if not is_name or text[previous.end() : word.start()] not in (
            (" ",) if name else gaps
        ):
            break
        name.append(word[0])
    return name
