"""PII entity kinds, with their detection patterns, normalisation rules and surrogate generators.

Secrets can be any length and are matched without backtracking. All other quantifiers in the patterns
are bounded, so scan time is linear in the text length.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, length, lower, rpad, trim

from starmart.llm.privacy import formats
from starmart.llm.privacy.formats import ALNUM, alphanumerics
from starmart.llm.privacy.names import GENDERED_ENDINGS, GIVEN_NAMES, TITLES

# Takes an identity, a seed and the number of extra characters allowed in the surrogate.
SurrogateGenerator = Callable[[Column, Column, int], Column]


def _with_padding(generate: Callable[[Column, Column], Column]) -> SurrogateGenerator:
    return lambda value, seed, extra: generate(
        rpad(value, length(value) + extra, alphanumerics(value)), seed
    )


def _regex_alternation(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, words))})"


@dataclass(frozen=True)
class Kind:
    """A kind of PII entity.

    A mention matches `before`, `body` and `after` in sequence, subject to the `context` lookaround.
    Only the body is replaced.
    """

    name: str
    body: str
    before: str = ""
    after: str = ""
    context: str = ""
    # Normalises a body. Bodies with the same normalised value refer to the same entity.
    identity: Callable[[Column], Column] = alphanumerics
    is_valid: Callable[[Column], Column] = isnotnull
    draw: SurrogateGenerator = _with_padding(formats.lookalike)

    @property
    def in_text(self) -> str:
        return f"{self.context}(?:{self.before})(?:{self.body})(?:{self.after})"

    @property
    def in_parts(self) -> str:
        return f"^({self.before})({self.body})({self.after})$"


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_NORTH_AMERICAN_PHONE = r"(?:\(\d{3}\)[\p{Punct} ]{0,4}|\d{3}[ .-])\d{3}[ .-]\d{4}"
_CAPITALISED_WORD = r"\p{Lu}\p{L}{1,39}+"
_GIVEN_NAME_PATTERN = _regex_alternation(chain.from_iterable(GIVEN_NAMES.values()))

EMAIL = Kind(
    "email",
    r"[\p{L}\p{N}_][\p{L}\p{N}._%+'-]{0,63}+@[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{1,63}+){0,8}",
    after=r"\.\p{L}{2,24}+",
    identity=lower,
)
IP_ADDRESS = Kind(
    "ip address",
    rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    context=r"(?<!\d\.)",
    identity=trim,
    draw=formats.address_like,
)
# Full or compressed IPv6 addresses, and MAC addresses.
HEX_ADDRESS = Kind(
    "hex address",
    rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?=[a-fA-F]{{0,3}}\d)(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}}"
    r"|(?:\p{XDigit}{2}:){5}\p{XDigit}{2}",
    context=rf"(?={_HEXTET}+:)",
    identity=lower,
)
CARD = Kind(
    "card",
    r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    is_valid=lambda digits: formats.luhn_remainder(digits) == 0,
    draw=_with_padding(formats.card_like),
)
SOCIAL_SECURITY = Kind("social security number", r"\d{3}-\d\d-\d{4}")
NATIONAL_PHONE = Kind("phone", _NORTH_AMERICAN_PHONE, before=r"(?:\+\d{1,3}[ .-]?)?")
INTERNATIONAL_PHONE = Kind(
    "phone",
    r"(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11}",
    before=r"\+(?:\d{1,3}[ .-]|[17]|[2-689]\d)",
)
IBAN = Kind(
    "iban",
    r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
    is_valid=lambda iban: formats.iban_remainder(iban) == 1,
    draw=_with_padding(formats.iban_like),
)
PREFIXED_SECRET = Kind(
    "secret", r"[\w-]{16,}+", before="AKIA|gh[pos]_|sk-|xox[bp]-", identity=trim
)
ASSIGNED_SECRET = Kind(
    "secret",
    r"(?=[A-Za-z_+/-]*+\d)[\w+/-]{8,}+",
    context=r"""(?<=["':=] ?)(?<=(?i:token|secret|passw(?:or)?d|(?:api|access|secret)[ _-]?key)\W{0,6}[:=]\W{0,6})""",
    identity=trim,
)
GIVEN_NAME = Kind("given name", f"(?iu:{_GIVEN_NAME_PATTERN})", identity=lower)
SURNAME = Kind(
    "surname",
    r"\p{L}{2,40}?",
    after=f"(?iu:{_regex_alternation(GENDERED_ENDINGS)})?",
    identity=lower,
)

_NUMERIC_KINDS = (
    IP_ADDRESS,
    CARD,
    SOCIAL_SECURITY,
    NATIONAL_PHONE,
    INTERNATIONAL_PHONE,
)
_CODE_KINDS = (HEX_ADDRESS, IBAN, PREFIXED_SECRET, ASSIGNED_SECRET)
# In priority order: a mention is classified as the first kind it matches.
ENTITY_KINDS = (EMAIL, *_NUMERIC_KINDS, *_CODE_KINDS, GIVEN_NAME, SURNAME)


def _build_scan_pattern(name_pattern: str) -> str:
    numeric_pattern = "|".join(kind.in_text for kind in _NUMERIC_KINDS)
    patterns = [
        EMAIL.in_text,
        rf"(?=[\d+(])(?:{numeric_pattern})",
        *(kind.in_text for kind in _CODE_KINDS),
        name_pattern,
    ]
    # Prefixed secrets skip the trailing boundary check. A rejected match would be rescanned from each prefix inside it.
    return rf"(?<!{ALNUM})(?:(?:{'|'.join(patterns)})(?!{ALNUM})|{PREFIXED_SECRET.in_text})"


# A person name is a title or known given name, optional further given names, and a capitalised surname.
PERSON_PATTERN = rf"(?=\S{{2,15}}+ \p{{Lu}})(?:{_regex_alternation(TITLES)}|{_GIVEN_NAME_PATTERN}) (?:{_GIVEN_NAME_PATTERN} ){{0,3}}{_CAPITALISED_WORD}(?:-{_CAPITALISED_WORD})?"
LEADING_TITLE_PATTERN = f"^{_regex_alternation(TITLES)} "
NON_PLAIN_WORD_PATTERN = rf"\P{{L}}|{PREFIXED_SECRET.in_parts}"
# The first scan finds full person names. Texts that contain any are rescanned for individual name tokens.
FIRST_SCAN = _build_scan_pattern(PERSON_PATTERN)
SECOND_SCAN = _build_scan_pattern(_CAPITALISED_WORD)
