"""Parsers that expand an anchor match into a PII span and validate it.

Each takes the text, the anchor's start and end offsets, and ``floor``, the lowest offset at which
a span may start. It returns the offset it scanned to, so the caller can skip that range, and the
span if it is valid. Scanning each range once keeps the runtime linear in the length of the text.
"""

import ipaddress
import string
from collections.abc import Callable

Span = tuple[int, int]
ParseResult = tuple[int, Span | None]
Parser = Callable[[str, int, int, int], ParseResult]

# Access key prefixes of common services, mapped to the valid lengths of the alphanumeric suffix.
KEY_PREFIXES = {"AKIA": (16,), "ASIA": (16,), "ghp_": (36,), "sk_live_": range(24, 100)}

_DIGITS = frozenset(string.digits)
_LETTERS = frozenset(string.ascii_letters)
_ALPHANUMERIC = _LETTERS | _DIGITS
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | {"-"}
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | set("._%+-")
_PHONE_CHARS = _DIGITS | set(" ().-")
_USER_INFO_CHARS = _ALPHANUMERIC | set("-._~%!$&'()*+,;=:")
_SECRET_CHARS = _ALPHANUMERIC | set("-_+/=.!#$%&*@")
_IPV6_CHARS = frozenset(string.hexdigits + ":")
_ACCOUNT_CHARS = _DIGITS | set(string.ascii_uppercase)
_KEYWORD_SEPARATORS = frozenset(" \t:=#.\"'")


def email(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse an email: a local part, an at-sign (possibly spelled out) and 2+ domain labels."""
    start = _run_start(text, at, _EMAIL_LOCAL_CHARS, floor)
    end, label_count = _scan_dotted_runs(text, after, _DOMAIN_LABEL_CHARS)
    return (end, (start, end)) if start < at and label_count >= 2 else (floor, None)


def ipv4(text: str, start: int, after: int, floor: int) -> ParseResult:
    """Parse an IPv4 address: four dot-separated octets, each at most 255."""
    end, octet_count = _scan_dotted_runs(text, start, _DIGITS, most=4)
    if octet_count < 4:
        return end, None
    octets = [part.lstrip("0") for part in text[start:end].split(".")]
    return end, (start, end) if all((len(n), n) <= (3, "255") for n in octets) else None


def card(text: str, start: int, after: int, floor: int) -> ParseResult:
    """Parse a card number: 16 to 19 digits, optionally grouped, that pass the Luhn check."""
    end = _find_grouped_end(text, start, _DIGITS)
    digits = _filter_chars(text[start:end], _DIGITS)
    return end, (
        (start, end) if 16 <= len(digits) <= 19 and _passes_luhn(digits) else None
    )


def phone(text: str, start: int, after: int, floor: int) -> ParseResult:
    """Parse a phone number: a plus sign and 8 to 15 digits, with optional separators."""
    if text[after : after + 1] not in _DIGITS:
        return after, None
    end = _run_start(
        text, _run_end(text, after, _PHONE_CHARS), _PHONE_CHARS - _DIGITS, after
    )
    return end, (
        (start, end)
        if 8 <= len(_filter_chars(text[after:end], _DIGITS)) <= 15
        else None
    )


def adjoining_card(text: str, start: int, after: int, floor: int) -> ParseResult:
    """Parse a card number (ungrouped or 4-4-4-4) that ``card`` misses due to adjacent digits."""
    group_end = end = _run_end(text, start, _DIGITS)
    if end - start == 4:
        window = text[start : start + 20]
        groups = (
            window[: _find_grouped_end(window, 0, _DIGITS)].replace("-", " ").split()
        )
        end = start + 19 if list(map(len, groups)) == [4] * 4 else end
    digits = _filter_chars(text[start:end], _DIGITS)
    if not (16 <= len(digits) <= 19 and _passes_luhn(digits)):
        return group_end, None
    digit_before = (
        start >= 2 and _find_grouped_end(text[start - 2 : start + 1], 0, _DIGITS) == 3
    )
    digit_after = _find_grouped_end(text[end - 1 : end + 2], 0, _DIGITS) == 3
    return end, (start, end) if digit_before or digit_after else None


def adjoining_phone(text: str, start: int, after: int, floor: int) -> ParseResult:
    """Parse a phone number that ``phone`` misses because a space and another number follow it."""
    scan_end, full_span = phone(text, start, after, floor)
    candidate = text[start : min(scan_end, start + 40)]
    span = None
    while not full_span and not span and " " in candidate:
        candidate = candidate.rpartition(" ")[0]
        _, span = phone(candidate, 0, 1, 0)
    return scan_end, span and (start, start + span[1])


def ipv6(text: str, colon: int, after: int, floor: int) -> ParseResult:
    """Parse a valid IPv6 address that has a digit and 3+ groups and is not part of a word."""
    start = _run_start(text, colon, _IPV6_CHARS, floor)
    end = _run_end(text, after, _IPV6_CHARS)
    address = text[start:end]
    if not address.endswith("::"):
        address = address.removesuffix(":")
    in_word = not _ALPHANUMERIC.isdisjoint(
        text[max(start - 1, 0) : start] + text[end : end + 1]
    )
    if in_word or sum(map(bool, address.split(":"))) < 3 or _DIGITS.isdisjoint(address):
        return end, None
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return end, None
    return end, (start, start + len(address))


def login(text: str, scheme: int, start: int, floor: int) -> ParseResult:
    """Parse the credentials (username and password) between a URL's scheme and host."""
    end = _run_end(text, start, _USER_INFO_CHARS)
    return end, (start, end) if end > start and text[end : end + 1] == "@" else None


def secret(text: str, cue: int, after: int, floor: int) -> ParseResult:
    """Parse a secret assigned to a keyword: 8+ characters, including a letter and a digit."""
    start = _run_end(text, after, _KEYWORD_SEPARATORS)
    if not {":", "="}.intersection(text[after:start]):
        return start, None
    end = _run_start(text, _run_end(text, start, _SECRET_CHARS), frozenset("."), start)
    value = text[start:end]
    is_valid = (
        len(value) >= 8
        and _filter_chars(value, _DIGITS)
        and _filter_chars(value, _LETTERS)
    )
    return end, (start, end) if is_valid else None


def prefixed_secret(text: str, start: int, after: int, floor: int) -> ParseResult:
    """Parse an access key that starts with one of ``KEY_PREFIXES``."""
    end = _run_end(text, after, _ALPHANUMERIC)
    at_word_boundary = text[max(start - 1, 0) : start] not in _ALPHANUMERIC
    is_key = at_word_boundary and end - after in KEY_PREFIXES.get(text[start:after], ())
    return end, (start, end) if is_key else None


def account(text: str, cue: int, after: int, floor: int) -> ParseResult:
    """Parse an account number after a keyword: an IBAN with a valid checksum, or 6 to 20 digits."""
    start = _run_end(text, after, _KEYWORD_SEPARATORS)
    if text[max(cue - 1, 0) : cue] in _LETTERS or start == after:
        return floor, None
    if text[start : start + 1] in _DIGITS:
        end = _find_grouped_end(text, start, _DIGITS)
        return end, (
            (start, end)
            if 6 <= len(_filter_chars(text[start:end], _DIGITS)) <= 20
            else None
        )
    candidate = text[start : start + 48]
    candidate = candidate[: _find_grouped_end(candidate, 0, _ACCOUNT_CHARS)]
    # Uppercase words may follow the IBAN, so drop trailing groups until it validates.
    while candidate and not _is_iban(_filter_chars(candidate, _ACCOUNT_CHARS)):
        candidate = candidate.rpartition(" ")[0]
    end = start + len(candidate)
    return (end, (start, end)) if candidate else (floor, None)


def _run_end(text: str, position: int, allowed: frozenset[str]) -> int:
    while position < len(text) and text[position] in allowed:
        position += 1
    return position


def _run_start(text: str, position: int, allowed: frozenset[str], floor: int) -> int:
    while position > floor and text[position - 1] in allowed:
        position -= 1
    return position


def _scan_dotted_runs(
    text: str, start: int, allowed: frozenset[str], most: int = -1
) -> tuple[int, int]:
    """Return the end offset and count of runs of ``allowed`` separated by single dots."""
    end = _run_end(text, start, allowed)
    count = int(end > start)
    while (
        0 < count != most
        and text.startswith(".", end)
        and text[end + 1 : end + 2] in allowed
    ):
        end = _run_end(text, end + 1, allowed)
        count = count + 1
    return end, count


def _find_grouped_end(text: str, start: int, allowed: frozenset[str]) -> int:
    """Return the end offset of runs of ``allowed`` separated by single spaces or dashes."""
    end = _run_end(text, start, allowed)
    while (
        end > start
        and text[end : end + 1] in (" ", "-")
        and text[end + 1 : end + 2] in allowed
    ):
        end = _run_end(text, end + 1, allowed)
    return end


def _filter_chars(text: str, allowed: frozenset[str]) -> str:
    return "".join(filter(allowed.__contains__, text))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_iban(number: str) -> bool:
    if not (15 <= len(number) <= 34 and number[:2].isalpha() and number[2:4].isdigit()):
        return False
    return (
        int("".join(str(int(char, 36)) for char in number[4:] + number[:4])) % 97 == 1
    )
