"""Generate keyed surrogates that preserve a PII entity's type, gender, script and format."""

import hashlib
import hmac
import ipaddress
import string
import unicodedata
from collections.abc import Sequence

from clinisort.llm.person_names import (
    ALPHABETS,
    FAMILY_ENDINGS,
    GIVEN_ENDINGS,
    GIVEN_NAMES,
    get_script,
)
from clinisort.llm.pii_detection import iban_remainder, luhn_remainder

# After this many collisions, treat the format's value space as saturated and lengthen candidates by one character.
ATTEMPTS_PER_LENGTH = 8


class _KeyedRandom:
    """Deterministic pseudorandom generator whose output cannot be reproduced or linked to its input without the key."""

    def __init__(self, key: bytes, *context: object):
        self.seed = hmac.digest(key, repr(context).encode(), "sha256")
        self.made = 0

    def below(self, limit: int) -> int:
        self.made += 1
        return (
            int.from_bytes(
                hashlib.blake2s(self.made.to_bytes(8), key=self.seed).digest()
            )
            % limit
        )

    def pick(self, options: Sequence[str]) -> str:
        return options[self.below(len(options))]

    def like(self, template: str) -> str:
        """Randomise the digits and letters of ``template``, preserving script, case and vowel/consonant class."""
        return "".join(map(self._like, template))

    def _like(self, character: str) -> str:
        if character.isdecimal():
            return chr(ord(character) - int(character) + self.below(10))
        if not character.isalpha():
            return character
        script = get_script(character)
        if script in ALPHABETS:
            vowels, consonants = ALPHABETS[script]
            letter = self.pick(
                vowels
                if unicodedata.normalize("NFD", character.lower())[0] in vowels
                else consonants
            )
        else:
            block = map(chr, range(ord(character) & ~127, (ord(character) | 127) + 1))
            letter = self.pick(
                [
                    other
                    for other in block
                    if other.isalpha() and get_script(other) == script
                ]
            ).lower()
        return letter.upper() if character.isupper() else letter


def generate_surrogate(
    key: bytes, entity_type: str, value: str, gender: str, attempt: int
) -> str:
    """Generate a surrogate in the same normalised form as ``value``. Each ``attempt`` yields a new candidate."""
    rng = _KeyedRandom(key, entity_type, value, attempt)
    extra_length = attempt // ATTEMPTS_PER_LENGTH
    match entity_type:
        case "email":
            local_part, _, domain = value.rpartition("@")
            host = _KeyedRandom(key, "domain", domain).like(domain.partition(".")[0])
            return f"{rng.like(local_part + '0' * extra_length)}@{host}.example.{_reserved_tld(domain)}"
        case "phone":
            digits = rng.like(value + "0" * extra_length)
            return (
                rng.pick("23456789") + digits[1:3] + rng.pick("23456789") + digits[4:]
            )
        case "ssn":
            return "9" + rng.like(value[1:] + "0" * extra_length)
        case "card":
            digits = value[:2] + rng.like(value[3:] + "0" * extra_length)
            return digits + str(-luhn_remainder(digits + "0") % 10)
        case "iban":
            account = rng.like(value[4:] + "0" * extra_length)
            return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + account):02}{account}"
        case "ipv4" if extra_length < 2:
            return _generate_ip_address(
                "240.0.0.0/4" if extra_length else "10.0.0.0/8", rng
            )
        case "ipv4" | "ipv6":
            return _generate_ip_address("2001:db8::/32", rng)
        case "given_name" | "family_name":
            return _generate_name(rng, entity_type, value, gender, attempt)
        case _ if set(value) <= set(string.hexdigits[:16]):
            return "".join(
                rng.pick(string.hexdigits[:16])
                for _ in range(len(value) + extra_length)
            )
        case _:
            return rng.like(value + "0" * extra_length)


def format_surrogate(surrogate: str, entity_type: str, mention: str) -> str:
    """Apply the separators and capitalisation of the original mention to the surrogate."""
    if entity_type in ("card", "iban", "phone", "ssn"):
        remaining = list(surrogate)
        formatted = [
            remaining.pop() if remaining and char.isalnum() else char
            for char in reversed(mention)
        ]
        return "".join([*remaining, *reversed(formatted)])
    if entity_type in ("access_key", "secret"):
        return surrogate
    return (
        surrogate.upper()
        if mention.isupper()
        else surrogate.title() if entity_type.endswith("name") else surrogate
    )


def _reserved_tld(domain: str) -> str:
    tld = domain.rpartition(".")[2]
    return tld if tld in ("com", "net") else "org"


def _generate_ip_address(network: str, rng: _KeyedRandom) -> str:
    addresses = ipaddress.ip_network(network)
    return str(addresses[rng.below(addresses.num_addresses)])


def _generate_name(
    rng: _KeyedRandom, entity_type: str, value: str, gender: str, attempt: int
) -> str:
    """Pick a real given name on early attempts, falling back to a synthetic name with a gender-specific suffix."""
    script_gender = get_script(value[0]), gender
    if (
        entity_type == "given_name"
        and script_gender in GIVEN_NAMES
        and attempt < ATTEMPTS_PER_LENGTH // 2
    ):
        return rng.pick(GIVEN_NAMES[script_gender]).lower()
    padding = value[:2] * (attempt // ATTEMPTS_PER_LENGTH)
    if entity_type == "given_name" and script_gender in GIVEN_ENDINGS:
        consonants = ALPHABETS[script_gender[0]][1]
        return (
            rng.like(padding + value[:2])
            + rng.pick(consonants)
            + GIVEN_ENDINGS[script_gender]
        )
    suffix = next(
        (
            suffix
            for suffix in FAMILY_ENDINGS
            if value.endswith(suffix) and value != suffix
        ),
        "",
    )
    return rng.like(padding + value.removesuffix(suffix)) + suffix
