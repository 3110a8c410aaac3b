"""Detection, validation and format-preserving permutation of personal identifiers (PII).

Each permutation function takes the matched text and a ``CipherFn``. It returns a valid replacement
in the same format, or None if the match fails validation.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits

CipherFn = Callable[[Sequence, Sequence[Sequence]], list]

_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_MONTHS = 12
_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial values of a US Social Security number; no others are issued.
_SSN_PART_RANGES = [[*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000)]


def _permute_chars(
    text: str, step: CipherFn, alphabets: Sequence[str] = (digits,)
) -> str:
    """Permute each character within its own alphabet, leaving all other characters unchanged."""
    alphabet_by_index = {
        i: alphabet
        for i, char in enumerate(text)
        for alphabet in alphabets
        if char in alphabet
    }
    replacements = dict(
        zip(
            alphabet_by_index,
            step(
                [text[i] for i in alphabet_by_index], list(alphabet_by_index.values())
            ),
        )
    )
    return "".join(replacements.get(i, char) for i, char in enumerate(text))


def _permute_preserving_case(
    text: str, step: CipherFn, letters: str = ascii_lowercase
) -> str:
    """Permute case-insensitively so case variants stay linkable, then restore the original case."""
    permuted = _permute_chars(text.translate(_TO_LOWER), step, (digits, letters))
    return "".join(
        new.upper() if old in ascii_uppercase else new
        for old, new in zip(text, permuted)
    )


def _luhn_check_digit(payload: str) -> str:
    reversed_digits = [int(char) for char in reversed(payload) if char.isdigit()]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[::2])
    return str(-(doubled_sum + sum(reversed_digits[1::2])) % 10)


def _permute_card(text: str, step: CipherFn) -> str | None:
    """Permute a card number, keeping the first (network) digit and recomputing the check digit."""
    if _luhn_check_digit(text[:-1]) != text[-1]:
        return None
    payload = text[0] + _permute_chars(text[1:-1], step)
    return payload + _luhn_check_digit(payload)


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(
        str(int(char, 36)) for char in f"{account}{country}00" if char != " "
    )
    return f"{98 - int(number) % 97:02}"


def _permute_iban(text: str, step: CipherFn) -> str | None:
    country = text[:2]
    check_digits = text[2:4]
    account = text[4:]
    if (
        len(account.replace(" ", "")) < 11
        or _iban_check_digits(country, account) != check_digits
    ):
        return None
    account = _permute_chars(account, step, (digits, ascii_uppercase))
    return country + _iban_check_digits(country, account) + account


def _permute_ssn(text: str, step: CipherFn) -> str | None:
    parts = list(map(int, text.split("-")))
    if not all(
        part in valid_range for part, valid_range in zip(parts, _SSN_PART_RANGES)
    ):
        return None
    return "{:03}-{:02}-{:04}".format(*step(parts, _SSN_PART_RANGES))


def _permute_phone(text: str, step: CipherFn) -> str | None:
    """Permute all but the country code, so a number maps consistently with or without one."""
    country_code = re.match(r"\+(?:1|\d{1,3}(?=\D)|\d\d)|", text)[0]
    national_number = text[len(country_code) :]
    if not 7 <= sum(map(str.isdigit, national_number)) <= 14:
        return None
    return country_code + _permute_chars(national_number, step)


def _permute_ipv4(text: str, step: CipherFn) -> str | None:
    octets = text.split(".")
    alphabets = [_OCTET_RANGES[len(octet)] for octet in octets]
    if not all(int(octet) in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(map(str, step(list(map(int, octets)), alphabets)))


def _permute_date(text: str, step: CipherFn) -> str | None:
    """Permute a date, preserving its separator and field order.

    A leading four-digit field is the year. Otherwise, dot-separated dates are parsed day first and
    the rest month first, unless only the opposite order is valid.

    A date maps to the same pseudonym in every format. Days after the 12th map to days after the
    12th, so the field order can still be inferred. Output months and days are padded to two digits.
    """
    separator = re.search(r"\D", text)[0]
    fields = text.split(separator)
    first, second, _ = numbers = list(map(int, fields))
    is_day_first = first > _MONTHS or (separator == "." and second <= _MONTHS)
    field_order = "Ymd" if len(fields[0]) == 4 else "dmY" if is_day_first else "mdY"
    parts = dict(zip(field_order, numbers))
    try:
        current_date = date(parts["Y"], parts["m"], parts["d"])
    except ValueError:
        return None
    if current_date.toordinal() not in _DATE_ORDINALS:
        return None
    while True:
        current_date = date.fromordinal(
            step([current_date.toordinal()], [_DATE_ORDINALS])[0]
        )
        if (current_date.day > _MONTHS) == (parts["d"] > _MONTHS):
            return separator.join(
                current_date.strftime(f"%{part}") for part in field_order
            )


def _permute_email(text: str, step: CipherFn) -> str:
    """Permute all but the top-level domain, since a personal domain identifies its owner."""
    prefix, dot, tld = text.rpartition(".")
    return _permute_preserving_case(prefix, step) + dot + tld


def _permute_secret(text: str, step: CipherFn) -> str:
    return _permute_preserving_case(text, step, "abcdef")


@dataclass(frozen=True)
class IdentifierFormat:
    """One format of an identifier kind. With ``may_overrun``, a match may include trailing text."""

    kind: str
    pattern: re.Pattern
    permute: Callable[[str, CipherFn], str | None]
    may_overrun: bool = False


def _compile_with_word_boundaries(pattern: str, or_before: str = "(?!)") -> re.Pattern:
    """Compile a pattern so that it does not match inside a longer word or number.

    Any punctuation counts as a boundary. A match may also end directly before ``or_before``.
    """
    return re.compile(
        f"(?<![0-9A-Za-z])(?:{pattern})(?:(?![0-9A-Za-z])|(?={or_before}))"
    )


def _with_dot_boundaries(pattern: str) -> str:
    """Wrap a pattern so that it does not match part of a decimal or version number."""
    return rf"(?<![0-9]\.)(?:{pattern})(?!\.[0-9])"


_EMAIL = r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,}"
_SECRET = r"""(?:(?<=[=:] ["'])|(?<=[=:]["']))[0-9A-Fa-f]{32,}+(?=["'])"""
_IBAN = r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
_GROUPED_CARD = r"[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"
_US_PHONE = r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
_INTERNATIONAL_PHONE = r"\+[0-9]{8,15}|\+[0-9]{1,3}(?:[ -]\(?[0-9]{1,8}\)?){2,5}"
_DATE_TEMPLATE = "[0-9]{4}_[0-9]{1,2}_[0-9]{1,2}|[0-9]{1,2}_[0-9]{1,2}_[0-9]{4}"
_DATE_PATTERNS = (
    _DATE_TEMPLATE.replace("_", "-"),
    _DATE_TEMPLATE.replace("_", "/"),
    _with_dot_boundaries(_DATE_TEMPLATE.replace("_", r"\.")),
)

# When valid matches overlap, the earlier format takes precedence. Formats with stricter validation
# come first, and major-network cards precede other digit groups that happen to pass the Luhn check.
IDENTIFIER_FORMATS = (
    IdentifierFormat("email", re.compile(_EMAIL), _permute_email),
    IdentifierFormat("secret", re.compile(_SECRET), _permute_secret),
    IdentifierFormat(
        "iban", _compile_with_word_boundaries(_IBAN), _permute_iban, may_overrun=True
    ),
    IdentifierFormat(
        "card",
        _compile_with_word_boundaries(
            f"{_with_dot_boundaries('[0-9]{13,19}')}|(?=[3-6])(?:{_GROUPED_CARD})"
        ),
        _permute_card,
    ),
    IdentifierFormat(
        "ssn",
        _compile_with_word_boundaries(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        _permute_ssn,
    ),
    IdentifierFormat(
        "ipv4",
        _compile_with_word_boundaries(
            _with_dot_boundaries(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}")
        ),
        _permute_ipv4,
    ),
    IdentifierFormat("phone", _compile_with_word_boundaries(_US_PHONE), _permute_phone),
    IdentifierFormat(
        "date",
        _compile_with_word_boundaries("|".join(_DATE_PATTERNS), or_before="T[0-9]{2}:"),
        _permute_date,
    ),
    IdentifierFormat(
        "card", _compile_with_word_boundaries(_GROUPED_CARD), _permute_card
    ),
    IdentifierFormat(
        "phone",
        _compile_with_word_boundaries(_INTERNATIONAL_PHONE),
        _permute_phone,
        may_overrun=True,
    ),
)
IDENTIFIER_KINDS = tuple(dict.fromkeys(fmt.kind for fmt in IDENTIFIER_FORMATS))
