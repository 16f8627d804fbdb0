"""PII detection and redaction by anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, digits, dialing prefixes, URL schemes and
keywords such as "IBAN". From each anchor, a small parser scans outward to the boundaries of the
value and validates it. Each parser has its own cursor and skips anchors before it, so scanning is
linear in the text length and spans of the same kind never overlap.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from typing import NamedTuple

import ahocorasick
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from listinglake.llm.columns import map_column, sanitize_text
from listinglake.session import register_module_by_value

register_module_by_value(__name__)

# Kinds detected by format alone, matched greedily.
BASE_KINDS = ("email", "ip", "card", "phone")
# Numbers that greedy matching misses because it also consumes an adjacent number.
ADJOINING_KINDS = ("adjoining_card", "adjoining_phone")
# The remaining kinds require a URL scheme or a keyword.
KINDS = (
    *BASE_KINDS,
    *ADJOINING_KINDS,
    "login_url",
    "tel",
    "iban",
    "account",
    "address",
)

DIGITS = frozenset(string.digits)
ALPHANUMERIC = frozenset(string.ascii_letters) | DIGITS
LOCAL_PART_CHARS = ALPHANUMERIC | frozenset("._%+-")
HOST_LABEL_CHARS = ALPHANUMERIC | frozenset("-")
USER_INFO_CHARS = ALPHANUMERIC | frozenset("-._~%!$&*+=:")
PHONE_CHARS = DIGITS | frozenset(" ().-")
KEYWORD_SEPARATORS = frozenset(" \t:=#.\"'")

URL_SCHEMES = (
    "http",
    "https",
    "ftp",
    "sftp",
    "ssh",
    "imap",
    "smtp",
    "postgresql",
    "mysql",
)
ACCOUNT_KEYWORDS = (
    "account",
    "account no",
    "account number",
    "acct",
    "customer id",
    "ssn",
    "passport",
)
STREET_SUFFIXES = frozenset(
    "street st road rd avenue ave lane ln drive dr boulevard blvd way".split()
)


class ParseResult(NamedTuple):
    """The result of parsing at an anchor. Text up to ``end`` is consumed, whether valid or not."""

    start: int
    end: int
    valid: bool


def find_pii_spans(text: Column | str) -> Column:
    """Return an array of ``(kind, start, end)`` spans, sorted by start and then in KINDS order.

    Offsets are in code points and ``end`` is exclusive. Spans of different kinds may overlap. Null
    or empty texts have no spans, and long texts are scanned in full. Every row, including
    duplicates, is processed independently, and no other column is read.
    """
    return_type = "array<struct<kind: string, start: bigint, end: bigint>>"
    return map_column(lambda: PiiScanner().spans, sanitize_text(text), return_type)


def redact_pii(text: Column | str) -> Column:
    """Replace each PII span with a placeholder such as ``<EMAIL>``. Nulls are preserved.

    Overlapping spans are merged and labeled with the kind of the first.
    """
    return map_column(lambda: PiiScanner().redact, make_valid_utf8(text), "string")


class PiiScanner:
    """Finds PII using an Aho-Corasick automaton that maps each anchor to the kinds to parse."""

    def __init__(self) -> None:
        anchors = {
            "@": ["email"],
            "tel:": ["tel"],
            "iban": ["iban"],
            "address": ["address"],
        }
        anchors |= {digit: ["ip", "card", "adjoining_card"] for digit in DIGITS}
        anchors |= {f"+{digit}": ["phone", "adjoining_phone"] for digit in DIGITS}
        anchors |= {f"{scheme}://": ["login_url"] for scheme in URL_SCHEMES}
        anchors |= {keyword: ["account"] for keyword in ACCOUNT_KEYWORDS}
        self.automaton = ahocorasick.Automaton()
        for anchor, kinds in anchors.items():
            for variant in (
                anchor,
                anchor.upper(),
                anchor.title(),
                anchor.capitalize(),
            ):
                self.automaton.add_word(
                    variant, (len(anchor), anchor[0].isalpha(), kinds)
                )
        self.automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        cursors = dict.fromkeys(KINDS, 0)
        matches = []
        for last_idx, (length, is_word, kinds) in self.automaton.iter(text):
            anchor_start = last_idx + 1 - length
            if is_word and text[anchor_start - 1 : anchor_start].isalnum():
                continue
            for kind in kinds:
                if anchor_start >= cursors[kind]:
                    start, cursors[kind], valid = PARSERS[kind](
                        text, anchor_start, last_idx + 1, cursors[kind]
                    )
                    if valid:
                        matches.append((kind, start, cursors[kind]))
        return sorted(matches, key=lambda span: (span[1], KINDS.index(span[0])))

    def redact(self, text: str | None) -> str | None:
        if text is None:
            return None
        parts, cursor = [], 0
        for kind, start, end in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


def _parse_email(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse an email address: a local part, an at-sign and a domain of two or more labels."""
    start = at
    while start > floor and text[start - 1] in LOCAL_PART_CHARS:
        start -= 1
    end = _scan_groups(text, after, HOST_LABEL_CHARS, ".")
    valid = start < at and "." in text[after:end]
    return ParseResult(start, end if valid else after, valid)


def _parse_ip(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse an IPv4 address: four dot-separated octets, each at most 255."""
    end = _scan_groups(text, at, DIGITS, ".", most=4)
    parts = text[at:end].split(".")
    if len(parts) < 4:
        return ParseResult(at, end, False)
    octets = [part.lstrip("0") for part in parts]
    return ParseResult(
        at, end, all(len(n) < 3 or len(n) == 3 and n <= "255" for n in octets)
    )


def _parse_card(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse a Luhn-valid card number of 12 to 19 digits, optionally grouped by spaces or dashes."""
    end = _scan_groups(text, at, DIGITS, " -")
    digits = text[at:end].replace(" ", "").replace("-", "")
    return ParseResult(at, end, 12 <= len(digits) <= 19 and _passes_luhn(digits))


def _parse_phone(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse an international phone number of 9 to 15 digits."""
    end, n_digits = _scan_phone_digits(text, at + 1)
    return ParseResult(at, end, 9 <= n_digits <= 15)


def _parse_adjoining_card(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse a card number (ungrouped or 4-4-4-4) separated from another number by one space."""
    end = first_group_end = _skip_chars(text, at, DIGITS)
    if end - at == 4 and text[at] in "3456":
        end = _scan_groups(text, at, DIGITS, " -", most=4)
    groups = text[at:end].replace("-", " ").split()
    if [len(group) for group in groups] not in ([15], [16], [4, 4, 4, 4]):
        return ParseResult(at, first_group_end, False)
    contexts = text[max(0, at - 2) : at][::-1], text[end : end + 2]
    has_adjacent_number = any(
        context[:1] == " " and context[1:] in DIGITS for context in contexts
    )
    valid = has_adjacent_number and _passes_luhn("".join(groups))
    return ParseResult(at, end if valid else first_group_end, valid)


def _parse_adjoining_phone(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse an overlong international number, truncating it at the last space within 15 digits."""
    end, n_digits = _scan_phone_digits(text, at + 1)
    groups = text[at:end].split(" ", 15)[:-1] if n_digits > 15 else []
    while (n_digits := sum(map(str.isdigit, "".join(groups)))) > 15:
        groups.pop()
    return ParseResult(at, at + len(" ".join(groups).rstrip(" ().-")), n_digits >= 9)


def _parse_tel(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse a national phone number after ``tel:``."""
    start = _skip_chars(text, after, KEYWORD_SEPARATORS)
    end, n_digits = _scan_phone_digits(text, start)
    return ParseResult(start, end, 7 <= n_digits <= 15)


def _parse_login_url(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse a URL containing userinfo, up to the end of its host. Other URLs are not PII."""
    userinfo_end = _skip_chars(text, after, USER_INFO_CHARS)
    if userinfo_end == after or not text.startswith("@", userinfo_end):
        return ParseResult(at, after, False)
    end = _scan_groups(text, userinfo_end + 1, HOST_LABEL_CHARS, ".")
    return ParseResult(at, end, end > userinfo_end + 1)


def _parse_iban(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse the longest run of groups after the keyword that forms an IBAN with a valid checksum."""
    start = _skip_chars(text, after, KEYWORD_SEPARATORS)
    groups = text[start : _scan_groups(text, start, ALPHANUMERIC, " ", most=9)].split(
        " "
    )
    while groups and not _is_iban("".join(groups)):
        groups.pop()
    return ParseResult(start, start + len(" ".join(groups)), bool(groups))


def _parse_account(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse an identifier after the keyword: up to 34 characters, with at least six digits."""
    start = _skip_chars(text, after, KEYWORD_SEPARATORS)
    end = _scan_groups(text, start, ALPHANUMERIC, "-") if start > after else start
    valid = end - start <= 34 and sum(map(str.isdigit, text[start:end])) >= 6
    return ParseResult(start, end if valid else at, valid)


def _parse_address(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse an address after the keyword: a house number, up to four words and a street suffix."""
    start = _skip_chars(text, after, KEYWORD_SEPARATORS)
    words = text[start : _scan_groups(text, start, ALPHANUMERIC, " ", most=6)].split(
        " "
    )
    while words and words[-1].lower() not in STREET_SUFFIXES:
        words.pop()
    valid = len(words) >= 3 and words[0][0] in DIGITS
    return ParseResult(start, start + len(" ".join(words)) if valid else after, valid)


# Each parser takes the text, the anchor's start (at) and end (after), and its kind's cursor (floor).
PARSERS: dict[str, Callable[[str, int, int, int], ParseResult]] = {
    "email": _parse_email,
    "ip": _parse_ip,
    "card": _parse_card,
    "phone": _parse_phone,
    "adjoining_card": _parse_adjoining_card,
    "adjoining_phone": _parse_adjoining_phone,
    "login_url": _parse_login_url,
    "tel": _parse_tel,
    "iban": _parse_iban,
    "account": _parse_account,
    "address": _parse_address,
}


def _skip_chars(text: str, at: int, allowed: frozenset[str]) -> int:
    while at < len(text) and text[at] in allowed:
        at += 1
    return at


def _scan_groups(
    text: str, at: int, allowed: frozenset[str], separators: str, most: int = 0
) -> int:
    """Return the end offset of ``allowed`` character groups delimited by single ``separators``."""
    end, n_groups = _skip_chars(text, at, allowed), 1
    while at < end < len(text) - 1 and n_groups != most:
        if text[end] not in separators or text[end + 1] not in allowed:
            break
        end = _skip_chars(text, end + 1, allowed)
        n_groups = n_groups + 1
    return end


def _scan_phone_digits(text: str, at: int) -> tuple[int, int]:
    """Return the offset just past a phone number's last digit, and its digit count."""
    number = text[at : _skip_chars(text, at, PHONE_CHARS)].rstrip(" ().-")
    return at + len(number), sum(map(str.isdigit, number))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_iban(code: str) -> bool:
    if not (15 <= len(code) <= 34 and code[:2].isalpha() and code[2:4].isdigit()):
        return False
    return int("".join(str(int(char, 36)) for char in code[4:] + code[:4])) % 97 == 1
