"""Parsers that expand an anchor match into a PII span and validate it.

Each parser takes the text, the anchor's `start` and `end` offsets, and `floor`, the offset where its previous call
stopped. It returns the bounds of the consumed span and whether that span is valid. Consumed input is never rescanned,
so parsing is linear in the length of the text.
"""

import re
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

ParseResult = tuple[int, int, bool]

_EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+){0,3}")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE_DIGITS = re.compile(r"[ ().0-9-]*")
_URL_TAIL = re.compile(r"""[^\s<>"']*""")
_AUTHORITY = re.compile(
    r"(?:[^@/?#]++@)?(?:[\w-]++(?:\.[\w-]++)*+|\[[0-9A-Fa-f:.]++\])(?::[0-9]{1,5})?(?:[/?#]|$)"
)
_LABEL_SUFFIX = re.compile(
    r"(?: ?(?:number|no|nr|id))?(?: is)?[ \t.:#=]{1,4}", re.IGNORECASE
)
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_SSN = re.compile(
    r"(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}(?![0-9])"
)
_ASSIGNED_VALUE = re.compile(r"""["']? {0,4}[:=] {0,4}["']?([^\s"',;&]+)""")
_ACCESS_KEY_TAIL = re.compile(r"[A-Za-z0-9_-]*")


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _is_word_start(text: str, start: int) -> bool:
    return start == 0 or not text[start - 1].isalnum()


def _match_after_label(
    text: str, start: int, end: int, pattern: re.Pattern
) -> re.Match | None:
    """Match `pattern` immediately after a label such as `Account no.:`."""
    label = _LABEL_SUFFIX.match(text, end) if _is_word_start(text, start) else None
    return pattern.match(text, label.end()) if label else None


def _parse_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    at_sign = start
    while start > floor and text[start - 1] in _EMAIL_LOCAL_CHARS:
        start -= 1
    domain = _DOMAIN.match(text, end)
    return (
        (start, domain.end(), True)
        if domain and start < at_sign
        else (start, end, False)
    )


def _parse_ip(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _DOTTED_NUMBERS.match(text, start)
    octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
    return (
        start,
        match.end(),
        len(octets) == 4
        and all(len(octet) <= 3 and int(octet) <= 255 for octet in octets),
    )


def _parse_card(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _GROUPED_DIGITS.match(text, start)
    digits = _extract_digits(match[0])
    luhn_terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(reversed(digits))
    )
    return start, match.end(), 12 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _parse_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    number = _PHONE_DIGITS.match(text, end)[0].rstrip(" ().-")
    return (
        start,
        end + len(number),
        number[:1].isdigit() and 9 <= len(_extract_digits(number)) <= 15,
    )


def _parse_url(text: str, start: int, end: int, floor: int) -> ParseResult:
    tail = _URL_TAIL.match(text, end)[0].rstrip(".,;:!?)")
    return start, end + len(tail), bool(_AUTHORITY.match(tail))


def _parse_iban(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IBAN. The pattern can also match trailing uppercase words, so drop groups until the checksum passes."""
    match = _match_after_label(text, start, end, _IBAN)
    candidate = match[0] if match else ""
    while len(compact := candidate.replace(" ", "")) >= 15:
        if (
            int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
            == 1
        ):
            return match.start(), match.start() + len(candidate), True
        candidate = candidate.rpartition(" ")[0]
    return start, end, False


def _parse_account(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _match_after_label(text, start, end, _GROUPED_DIGITS)
    return (
        (*match.span(), 7 <= len(_extract_digits(match[0])) <= 20)
        if match
        else (start, end, False)
    )


def _parse_ssn(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _match_after_label(text, start, end, _SSN)
    return (*match.span(), True) if match else (start, end, False)


def _parse_secret(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a value assigned to a key such as `token`. Require letters and digits to exclude prose and placeholders."""
    if not (match := _ASSIGNED_VALUE.match(text, end)):
        return start, end, False
    value = match[1]
    return *match.span(1), len(value) >= 8 and any(map(str.isdigit, value)) and any(
        map(str.isalpha, value)
    )


def _parse_access_key(text: str, start: int, end: int, floor: int) -> ParseResult:
    if not _is_word_start(text, start):
        return start, end, False
    tail = _ACCESS_KEY_TAIL.match(text, end)[0]
    return (
        start,
        end + len(tail),
        len(tail) >= 16 and (tail.isupper() or any(map(str.isdigit, tail))),
    )


class PiiKind(NamedTuple):
    """A PII category, defined by its lowercase anchors and the parser they trigger."""

    anchors: Sequence[str]
    parse: Callable[[str, int, int, int], ParseResult]


# Spans with the same start offset are sorted in this order.
PII_KINDS = {
    "email": PiiKind(["@"], _parse_email),
    "ip": PiiKind(list(string.digits), _parse_ip),
    "card": PiiKind(list(string.digits), _parse_card),
    "phone": PiiKind(["+"], _parse_phone),
    "url": PiiKind(
        [
            "http://",
            "https://",
            "ftp://",
            "ssh://",
            "postgresql://",
            "mysql://",
            "mongodb://",
        ],
        _parse_url,
    ),
    "iban": PiiKind(["iban"], _parse_iban),
    "account": PiiKind(
        ["account", "acct", "konto", "compte", "cuenta"], _parse_account
    ),
    "ssn": PiiKind(["ssn", "social security"], _parse_ssn),
    "secret": PiiKind(
        [
            "token",
            "secret",
            "password",
            "passwd",
            "api_key",
            "api-key",
            "apikey",
            "access_key",
        ],
        _parse_secret,
    ),
    "access_key": PiiKind(
        ["akia", "ghp_", "xoxb-", "sk-", "sk_live_"], _parse_access_key
    ),
}
