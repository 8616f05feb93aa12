"""Format-preserving pseudonymization of personally identifiable information (PII).

Each candidate is validated with a checksum, range or date check, then mapped to another valid value of the same kind by
a keyed Feistel permutation. The mapping is deterministic and collision-free: equal values get the same pseudonym in
every document regardless of punctuation, and distinct values never share one. It needs no lookup table or shuffle.
"""

from __future__ import annotations

import ipaddress
import re
import string
import unicodedata
from collections.abc import Callable, Iterable
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame

from crosswind.llm.feistel import FeistelCipher
from crosswind.llm.tasks import Columns, add_text_features, valid_utf8_column

_FIRST_DAY = date(1900, 1, 1).toordinal()
_LAST_DAY = date(2099, 12, 31).toordinal()
_MONTHS = "January February March April May June July August September October November December".split()
_DAY_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
# Valid values for each part of a social security number, and for an IPv4 octet by digit count.
_SSN_PART_RANGES = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_OCTET_RANGES_BY_DIGITS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_CHARACTERS_PER_BLOCK = 128


def pseudonymize(docs: DataFrame, secret: str) -> DataFrame:
    """Pseudonymize PII throughout ``text``, and add the ``n_replaced`` and ``replacements`` columns.

    Each replacement has a ``kind`` and ``start`` and ``end`` character offsets into the output text. The kinds are
    card, iban, ssn, phone, ipv4, ipv6, mac, date, email and secret. Numbers that fail validation are left unchanged.
    When matches overlap, the earliest wins, then the longest. Anyone who knows ``secret`` can reverse the mapping.

    Null text stays null, with no replacements. Rows are processed independently, so duplicate rows and null ids are
    preserved.
    """
    cipher = FeistelCipher(secret)

    def pseudonymize_batch(column: pa.Array) -> Columns:
        texts, replacements = zip(
            *(
                pseudonymize_text(text, cipher) if text else (text, [])
                for text in column.to_pylist()
            )
        )
        return {
            "text": texts,
            "n_replaced": list(map(len, replacements)),
            "replacements": replacements,
        }

    schema = "text string, n_replaced bigint, replacements array<struct<kind: string, start: int, end: int>>"
    return add_text_features(docs, valid_utf8_column(), schema, pseudonymize_batch)


def pseudonymize_text(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymized text and its replacements. Only lines that match the PII prefilter are scanned."""
    candidates, line_end = [], 0
    while hit := _PII_PREFILTER_PATTERN.search(text, line_end):
        line_start = text.rfind("\n", 0, hit.start()) + 1
        line_end = text.find("\n", hit.end()) + 1 or len(text)
        for kind, pattern, handler in _PII_FORMATS:
            match = pattern.search(text, line_start, line_end)
            while match:
                if pseudonym := handler(match, cipher):
                    candidates.append(
                        (
                            *match.span(
                                "value" if "value" in pattern.groupindex else 0
                            ),
                            kind,
                            pseudonym,
                        )
                    )
                    match = pattern.search(text, match.end(), line_end)
                else:
                    match = _rematch_without_last_word(match) or pattern.search(
                        text, match.start() + 1, line_end
                    )

    parts, replacements, cursor, shift = [], [], 0, 0
    for start, end, kind, pseudonym in sorted(
        candidates, key=lambda candidate: (candidate[0], -candidate[1])
    ):
        if start >= cursor:
            parts += [text[cursor:start], pseudonym]
            replacements.append((kind, start + shift, start + shift + len(pseudonym)))
            cursor = end
            shift = shift + len(pseudonym) - (end - start)
    return "".join([*parts, text[cursor:]]), replacements


def _rematch_without_last_word(match: re.Match) -> re.Match | None:
    """Retry a match without its last word, since a greedy match can overrun, e.g. an IBAN followed by '100 EUR'."""
    end = match.string.rfind(" ", *match.span())
    return match.re.match(match.string, match.start(), end) if end > 0 else None


def _strip_non_alnum(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _apply_layout(layout: str, characters: Iterable[str]) -> str:
    """Replace the alphanumeric characters of ``layout`` with ``characters``, preserving its punctuation."""
    characters = iter(characters)
    return "".join(next(characters) if char.isalnum() else char for char in layout)


def _get_alphabet(character: str) -> str:
    """Return the character's ASCII class, or else all characters of its Unicode category in its 128-code-point page."""
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        if character in alphabet:
            return alphabet
    page = map(chr, range(ord(character) & ~0x7F, (ord(character) | 0x7F) + 1))
    return "".join(
        other
        for other in page
        if unicodedata.category(other) == unicodedata.category(character)
    )


def _permute_characters(value: str, cipher: FeistelCipher, tweak: str) -> str:
    """Permute letters and digits within their character classes. Long hexadecimal strings stay hexadecimal."""
    stripped, permuted = _strip_non_alnum(value), []
    is_hex = len(stripped) >= 16 and set(stripped) <= set(string.hexdigits)
    for offset in range(0, len(stripped), _CHARACTERS_PER_BLOCK):
        block = stripped[offset : offset + _CHARACTERS_PER_BLOCK]
        alphabets = [
            (
                _get_alphabet(char)[:6]
                if is_hex and char.isalpha()
                else _get_alphabet(char)
            )
            for char in block
        ]
        permuted += cipher.permute_symbols(block, alphabets, f"{tweak}:{offset}")
    return _apply_layout(value, permuted)


def _luhn_check_digit(digits: str) -> str:
    weighted = (
        sum(divmod(int(digit) * (2 - index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )
    return str(-sum(weighted) % 10)


def _pseudonymize_card(match: re.Match, cipher: FeistelCipher) -> str | None:
    digits = _strip_non_alnum(match[0])
    if _luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_characters(digits[1:-1], cipher, "card")
    return _apply_layout(match[0], payload + _luhn_check_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(char, 36)) for char in account + country)) * 100 % 97:02d}"


def _pseudonymize_iban(match: re.Match, cipher: FeistelCipher) -> str | None:
    iban = _strip_non_alnum(match[0])
    country = iban[:2]
    check_digits = iban[2:4]
    account = iban[4:]
    if len(iban) < 15 or _iban_check_digits(country, account) != check_digits:
        return None
    account = "".join(
        cipher.permute_symbols(
            account, list(map(_get_alphabet, account)), f"iban:{country}"
        )
    )
    return _apply_layout(
        match[0], country + _iban_check_digits(country, account) + account
    )


def _pseudonymize_ssn(match: re.Match, cipher: FeistelCipher) -> str | None:
    parts = list(map(int, match[0].split("-")))
    if not all(
        part in valid_values for part, valid_values in zip(parts, _SSN_PART_RANGES)
    ):
        return None
    return "{:03d}-{:02d}-{:04d}".format(
        *cipher.permute_symbols(parts, _SSN_PART_RANGES, "ssn")
    )


def _pseudonymize_north_american_phone(match: re.Match, cipher: FeistelCipher) -> str:
    digits = _strip_non_alnum(match[0])
    prefix = digits[:-10]
    number = digits[-10:]
    alphabets = [string.digits] * 10
    # Valid area codes and exchange codes start with 2-9.
    for index in (0, 3):
        alphabets[index] = "01" if number[index] in "01" else "23456789"
    return _apply_layout(
        match[0], [*prefix, *cipher.permute_symbols(number, alphabets, "phone")]
    )


def _pseudonymize_international_phone(match: re.Match, cipher: FeistelCipher) -> str:
    """Pseudonymize a phone number, preserving the first three digits, which contain the country code."""
    digits = _strip_non_alnum(match[0])
    return _apply_layout(
        match[0],
        digits[:3] + _permute_characters(digits[3:], cipher, f"phone:{digits[:3]}"),
    )


def _pseudonymize_ipv4(match: re.Match, cipher: FeistelCipher) -> str | None:
    parts = match[0].split(".")
    octets = list(map(int, parts))
    ranges = [_OCTET_RANGES_BY_DIGITS[len(part)] for part in parts]
    if not all(octet in valid_values for octet, valid_values in zip(octets, ranges)):
        return None
    return ".".join(map(str, cipher.permute_symbols(octets, ranges, "ipv4")))


def _preserve_case(value: str, pseudonym: str) -> str:
    return pseudonym.upper() if value.isupper() else pseudonym


def _pseudonymize_ipv6(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize all but the first group, preserving significant digit counts so that any IPv6 notation still fits."""
    try:
        groups = [
            int(group, 16)
            for group in ipaddress.IPv6Address(match[0]).exploded.split(":")[1:]
        ]
    except ValueError:
        return None
    groups = list(filter(None, groups))
    ranges = [
        range(16 ** (len(f"{group:x}") - 1), 16 ** len(f"{group:x}"))
        for group in groups
    ]
    permuted = iter(cipher.permute_symbols(groups, ranges, "ipv6"))
    prefix, *hextets = match[0].split(":")
    hextets = [
        f"{next(permuted):x}".zfill(len(group)) if group.strip("0") else group
        for group in hextets
    ]
    return _preserve_case(match[0], ":".join([prefix, *hextets]))


def _pseudonymize_mac(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize all but the vendor prefix (OUI). Six dash-separated decimal numbers are skipped as a likely list."""
    digits = _strip_non_alnum(match[0]).lower()
    if match["mark"] == "-" and digits.isdigit():
        return None
    device_id = cipher.permute(int(digits[6:], 16), 16**6, f"mac:{digits[:6]}")
    return _preserve_case(
        match[0], _apply_layout(match[0], f"{digits[:6]}{device_id:06x}")
    )


def _pseudonymize_date(match: re.Match, cipher: FeistelCipher) -> str | None:
    raw_month = match["month"]
    month = (
        int(raw_month)
        if raw_month.isdigit()
        else 1 + [name[:3] for name in _MONTHS].index(raw_month[:3])
    )
    try:
        ordinal = date(int(match["year"]), month, int(match["day"])).toordinal()
    except ValueError:
        return None
    if not _FIRST_DAY <= ordinal <= _LAST_DAY:
        return None
    new_date = date.fromordinal(
        _FIRST_DAY
        + cipher.permute(ordinal - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, "date")
    )
    fields = {
        name: str(getattr(new_date, name)).zfill(len(match[name]))
        for name in ("year", "month", "day")
    }
    if not raw_month.isdigit():
        fields["month"] = _MONTHS[new_date.month - 1][
            : None if raw_month in _MONTHS and " " in match[0] else 3
        ]
        fields["day"] = (
            fields["day"]
            if match["day"].startswith("0") or " " not in match[0]
            else str(new_date.day)
        )
    if match.groupdict().get("suffix"):
        fields["suffix"] = _DAY_SUFFIXES.get(new_date.day, "th")
    ordered_fields = (fields[name] for name in sorted(fields, key=match.start))
    return re.sub(
        r"[0-9]+|[A-Za-z]+",
        lambda token: "of" if token[0] == "of" else next(ordered_fields),
        match[0],
    )


def _pseudonymize_email(match: re.Match, cipher: FeistelCipher) -> str:
    """Permute the mailbox and domain separately, ignoring ASCII case, so addresses that share a domain still do."""
    lowercased = "".join(char.lower() if char.isascii() else char for char in match[0])
    mailbox, host = lowercased.split("@")
    domain, tld = host.rsplit(".", 1)
    pseudonym = f"{_permute_characters(mailbox, cipher, f'mailbox:{host}')}@{_permute_characters(domain, cipher, 'domain')}.{tld}"
    return "".join(
        new.upper() if old in string.ascii_uppercase else new
        for new, old in zip(pseudonym, match[0])
    )


def _pseudonymize_secret(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a credential. A plain word after a colon is skipped as prose, e.g. 'the secret: patience'."""
    value = match["value"]
    separator = match.groupdict().get("sign", "=")
    is_prose = (
        separator.strip() == ":"
        and _strip_non_alnum(value).isalpha()
        and value[1:].islower()
    )
    return (
        None
        if is_prose or not _strip_non_alnum(value)
        else _permute_characters(value, cipher, "secret")
    )


def _compile_standalone_pattern(pattern: str) -> re.Pattern:
    """Compile ``pattern`` with boundary checks so that it never matches inside a longer word or number."""
    return re.compile(
        rf"(?<![A-Za-z0-9])(?<![0-9][.-])(?:{pattern})(?![A-SU-Za-z0-9]|T(?![0-9])|[.-][0-9])",
        re.ASCII,
    )


_DAY = r"(?P<day>\d\d?)"
_MONTH = r"(?P<month>\d\d?)"
_YEAR = r"(?P<year>\d{4})"
_MONTH_NAME_PATTERN = (
    f"(?P<month>{'|'.join([*_MONTHS, *(name[:3] for name in _MONTHS)])})"
)
_ORDINAL_DAY_PATTERN = rf"{_DAY}(?P<suffix>st|nd|rd|th)?"
_HEX_DIGIT_PATTERN = "[0-9A-Fa-f]"
_SECRET_NAME_PATTERN = (
    "password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|secret[_-]?key"
)

_PII_PREFILTER_PATTERN = re.compile(r"[0-9@=:_]|AKIA|ASIA")
# (kind, pattern, handler that validates and pseudonymizes a match). For identical spans, the earlier entry wins.
_PII_FORMATS: list[
    tuple[str, re.Pattern, Callable[[re.Match, FeistelCipher], str | None]]
] = [
    (
        "email",
        re.compile(r"(?<![\w.%+-])[\w.%+-]+@(?:[\w-]+\.)+[^\W\d_]{2,}"),
        _pseudonymize_email,
    ),
    (
        "card",
        _compile_standalone_pattern(
            r"[2-6]\d{12,18}|[2-6]\d{3}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
        ),
        _pseudonymize_card,
    ),
    (
        "iban",
        _compile_standalone_pattern(
            r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
        ),
        _pseudonymize_iban,
    ),
    ("ssn", _compile_standalone_pattern(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    (
        "phone",
        _compile_standalone_pattern(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}"
        ),
        _pseudonymize_north_american_phone,
    ),
    (
        "phone",
        _compile_standalone_pattern(r"\+1 ?\d{3} ?\d{3} ?\d{4}"),
        _pseudonymize_north_american_phone,
    ),
    (
        "phone",
        _compile_standalone_pattern(r"\+[2-9](?:(?:[ .-]| ?\(|\) ?)?\d){7,14}"),
        _pseudonymize_international_phone,
    ),
    (
        "ipv4",
        _compile_standalone_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _pseudonymize_ipv4,
    ),
    (
        "ipv6",
        _compile_standalone_pattern(
            rf"(?:[23]{_HEX_DIGIT_PATTERN}|[Ff][C-Ec-e]){_HEX_DIGIT_PATTERN}{{2}}(?:::?{_HEX_DIGIT_PATTERN}{{1,4}}){{2,7}}(?!:{_HEX_DIGIT_PATTERN})"
        ),
        _pseudonymize_ipv6,
    ),
    (
        "mac",
        _compile_standalone_pattern(
            rf"(?<!\b{_HEX_DIGIT_PATTERN}{{2}}:){_HEX_DIGIT_PATTERN}{{2}}(?=(?P<mark>[:-]))(?:(?P=mark){_HEX_DIGIT_PATTERN}{{2}}){{5}}(?!:{_HEX_DIGIT_PATTERN})"
        ),
        _pseudonymize_mac,
    ),
    (
        "date",
        _compile_standalone_pattern(rf"{_YEAR}(?P<mark>[./-]){_MONTH}(?P=mark){_DAY}"),
        _pseudonymize_date,
    ),
    (
        "date",
        _compile_standalone_pattern(rf"{_MONTH}(?P<mark>[/-]){_DAY}(?P=mark){_YEAR}"),
        _pseudonymize_date,
    ),
    (
        "date",
        _compile_standalone_pattern(rf"{_DAY}(?P<mark>[./-]){_MONTH}(?P=mark){_YEAR}"),
        _pseudonymize_date,
    ),
    (
        "date",
        _compile_standalone_pattern(
            rf"{_MONTH_NAME_PATTERN}\.? {_ORDINAL_DAY_PATTERN},? {_YEAR}"
        ),
        _pseudonymize_date,
    ),
    (
        "date",
        _compile_standalone_pattern(
            rf"{_ORDINAL_DAY_PATTERN}(?:\.? | of |-){_MONTH_NAME_PATTERN}(?:\.?,? |-){_YEAR}"
        ),
        _pseudonymize_date,
    ),
    (
        "secret",
        re.compile(r"\b(?:AKIA|ASIA)(?P<value>[A-Z0-9]{16})\b"),
        _pseudonymize_secret,
    ),
    (
        "secret",
        re.compile(
            r"\b(?:gh[oprsu]_|[ps]k_(?:live|test)_|sk-|xox[abp]-)(?P<value>[A-Za-z0-9_-]{20,})"
        ),
        _pseudonymize_secret,
    ),
    (
        "secret",
        re.compile(
            rf"""(?i:{_SECRET_NAME_PATTERN})(?P<sign>["']? ?[=:] ?["']?)(?P<value>[^\s"',;]{{6,}})"""
        ),
        _pseudonymize_secret,
    ),
]
