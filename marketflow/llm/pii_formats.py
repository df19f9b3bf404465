"""Detection patterns, validation and format-preserving replacement for each kind of PII.

Each replacement function takes a key and the matched text, and returns the pseudonym, or None if validation fails.
The permutation ignores formatting, so "4111 1111 1111 1111" and "4111111111111111" get the same digits.
"""

import re
import string
from datetime import date
from math import prod

from marketflow.llm.feistel import FeistelPermutation

FIRST_DAY = date(1900, 1, 1).toordinal()
LAST_DAY = date(2099, 12, 31).toordinal()
MONTHS = "January February March April May June July August September October November December".split()

_MONTH_PATTERN = f"(?i:{'|'.join(MONTHS + [month[:3] for month in MONTHS])})"
_MONTH_NUMBERS = {month[:3].lower(): number for number, month in enumerate(MONTHS, 1)}
_CHARACTER_CLASSES = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_HEX_CLASSES = (string.digits, "abcdef", "ABCDEF")


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _replace_digits(text: str, digits: str) -> str:
    digit_iter = iter(digits)
    return re.sub("[0-9]", lambda _: next(digit_iter), text)


def _permute_fields(
    key: bytes, tweak: str, values: list[int], radices: list[int]
) -> list[int]:
    """Permute several bounded values together, as the digits of one mixed-radix number."""
    number = 0
    for value, radix in zip(values, radices, strict=True):
        number = number * radix + value
    number = FeistelPermutation(key, tweak, prod(radices)).successor(number)
    permuted = []
    for radix in reversed(radices):
        number, value = divmod(number, radix)
        permuted.append(value)
    return permuted[::-1]


def _permute_text(
    key: bytes,
    tweak: str,
    text: str,
    char_classes: tuple[str, ...] = _CHARACTER_CLASSES,
) -> str:
    """Apply a keyed permutation that preserves each position's character class. Other characters are unchanged."""
    alphabets = [
        next((alphabet for alphabet in char_classes if char in alphabet), char)
        for char in text
    ]
    indices = list(map(str.index, alphabets, text))
    return "".join(
        map(
            str.__getitem__,
            alphabets,
            _permute_fields(key, tweak, indices, list(map(len, alphabets))),
        )
    )


def _luhn_check_digit(payload: str) -> str:
    total = sum(
        sum(divmod(int(digit) * (2 - i % 2), 10))
        for i, digit in enumerate(reversed(payload))
    )
    return str(-total % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _pseudonymize_card(key: bytes, text: str) -> str | None:
    """Pseudonymize a card number, preserving the leading industry digit and recomputing the Luhn check digit."""
    digits = _extract_digits(text)
    if _luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_text(key, f"card {digits[0]}", digits[1:-1])
    return _replace_digits(text, payload + _luhn_check_digit(payload))


def _pseudonymize_iban(key: bytes, text: str) -> str | None:
    """Pseudonymize an IBAN, preserving the country code and recomputing the check digits.

    If the checksum fails, retry without the last matched group, which may be a word that follows the IBAN.
    """
    compact = text.replace(" ", "")
    country = compact[:2]
    check_digits = compact[2:4]
    account = compact[4:]
    if len(compact) < 15:
        return None
    if _iban_check_digits(country, account) != check_digits:
        head, _, tail = text.rpartition(" ")
        return (pseudonym := _pseudonymize_iban(key, head)) and f"{pseudonym} {tail}"
    account = _permute_text(key, f"iban {country}", account)
    char_iter = iter(country + _iban_check_digits(country, account) + account)
    return re.sub(r"\S", lambda _: next(char_iter), text)


def _pseudonymize_ssn(key: bytes, text: str) -> str | None:
    """Pseudonymize an SSN. Valid areas are 001-899 excluding 666; group 00 and serial 0000 are invalid."""
    area, group, serial = map(int, text.split("-"))
    if not (0 < area < 900 and area != 666 and group and serial):
        return None
    area, group, serial = _permute_fields(
        key, "ssn", [area - 1 - (area > 666), group - 1, serial - 1], [898, 99, 9999]
    )
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _pseudonymize_phone(key: bytes, text: str) -> str | None:
    """Pseudonymize a phone number, preserving the country code prefix: one digit in zones 1 and 7, two elsewhere."""
    digits = _extract_digits(text)
    prefix_len = (
        (1 if digits[0] in "17" else 2) if text.startswith("+") else len(digits) - 10
    )
    return _replace_digits(
        text, digits[:prefix_len] + _permute_text(key, "phone", digits[prefix_len:])
    )


def _pseudonymize_ip_address(key: bytes, text: str) -> str | None:
    """Pseudonymize an IPv4 address, preserving each octet's digit count and therefore the total length."""
    octets = text.split(".")
    values = list(map(int, octets))
    if max(values) > 255:
        return None
    ranges = [
        range(10) if value < 10 else range(10, 100) if value < 100 else range(100, 256)
        for value in values
    ]
    indices = _permute_fields(
        key, "ip", list(map(range.index, ranges, values)), list(map(len, ranges))
    )
    return ".".join(
        str(octet_range[i]).zfill(len(octet))
        for octet_range, i, octet in zip(ranges, indices, octets, strict=True)
    )


def _format_like(model: str, value: int) -> str:
    if model.isdigit():
        return str(value).zfill(len(model))
    name = MONTHS[value - 1] if model.title() in MONTHS else MONTHS[value - 1][:3]
    return (
        name.upper() if model.isupper() else name.lower() if model.islower() else name
    )


def _pseudonymize_date(key: bytes, text: str) -> str | None:
    """Map a date to another valid date in 1900-2099. Slash dates are month-first unless the first field exceeds 12."""
    parts = re.split(r"(\W+)", text)
    fields = parts[::2]
    if fields[0].isalpha() or parts[1] == "/" and int(fields[0]) <= 12:
        order = ("month", "day", "year")
    else:
        order = (
            ("year", "month", "day")
            if len(fields[0]) == 4
            else ("day", "month", "year")
        )
    numbers = [
        int(field) if field.isdigit() else _MONTH_NUMBERS[field[:3].lower()]
        for field in fields
    ]
    try:
        ordinal = date(**dict(zip(order, numbers, strict=True))).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= ordinal <= LAST_DAY:
        return None
    new_date = date.fromordinal(
        FIRST_DAY
        + FeistelPermutation(key, "date", LAST_DAY - FIRST_DAY + 1).successor(
            ordinal - FIRST_DAY
        )
    )
    parts[::2] = [
        _format_like(field, getattr(new_date, name))
        for field, name in zip(fields, order, strict=True)
    ]
    return "".join(parts)


def _pseudonymize_email(key: bytes, text: str) -> str | None:
    """Pseudonymize an email address, preserving its top-level domain and casing. Domains are mapped consistently."""
    user, domain = text.encode().lower().decode().split("@")
    name, _, tld = domain.rpartition(".")
    pseudonym = f"{_permute_text(key, f'user {domain}', user)}@{_permute_text(key, 'domain', name)}.{tld}"
    return "".join(
        new.upper() if old.isupper() else new
        for old, new in zip(text, pseudonym, strict=True)
    )


def _pseudonymize_access_key(key: bytes, text: str) -> str | None:
    return text[:4] + _permute_text(key, "access key", text[4:])


def _secret(key: bytes, text: str) -> str | None:
    """Pseudonymize a secret. Values without digits are skipped as prose, and hexadecimal values stay hexadecimal."""
    if not _extract_digits(text):
        return None
    is_hexadecimal = set(text) <= set(string.hexdigits)
    return _permute_text(
        key, "secret", text, _HEX_CLASSES if is_hexadecimal else _CHARACTER_CLASSES
    )


# PII kind -> (pattern, replacement function). If several patterns match at one position, the first takes precedence.
PII_FORMATS = {
    "email": (
        r"(?u:[\w.%+-]{1,64}+)@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    "card": (
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
        _pseudonymize_iban,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+[1-9](?:[ .()-]{0,2}\d){7,14}",
        _pseudonymize_phone,
    ),
    "ip_address": (r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
    "date": (
        rf"\d{{4}}[-/]\d\d?[-/]\d\d?|\d\d?[-/.]\d\d?[-/.]\d{{4}}|\d\d? {_MONTH_PATTERN},? \d{{4}}|{_MONTH_PATTERN}\.? \d\d?,? \d{{4}}",
        _pseudonymize_date,
    ),
    "access_key": (r"A[KS]IA[A-Z0-9]{16}", _pseudonymize_access_key),
    "secret": (r"[A-Za-z0-9+/_-]{8,512}", _secret),
}

# Context that must precede the value for some PII kinds.
_PREFIX_PATTERNS = {
    "secret": r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
}

# A match cannot start or end inside a word or a longer dotted number, but a date may have an ISO time suffix.
_STARTS = r"(?<![A-Za-z0-9])(?<!\d\.)"
_ENDS = r"(?:(?=T\d\d:)|(?![A-Za-z0-9]|\.\d))"

PII_PATTERN = re.compile(
    _STARTS
    + f"(?:{'|'.join(f'{_PREFIX_PATTERNS.get(kind, "")}(?P<{kind}>{pattern})' for kind, (pattern, _) in PII_FORMATS.items())})"
    + _ENDS,
    re.ASCII,
)

# Every valid PII value contains a match for this pattern, so texts without one can be skipped.
PREFILTER_PATTERN = "[0-9@]|A[KS]IA"
