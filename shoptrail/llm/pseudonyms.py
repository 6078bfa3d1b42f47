"""Format-preserving PII pseudonymization that maps equal values consistently across documents.

Each PII type is detected by regex, validated, and permuted within the valid values of its format,
so a card number maps to a card number and a date maps to a valid date.
"""

import re
from collections.abc import Callable
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, make_valid_utf8, when

from shoptrail.llm.feistel import FeistelCipher

_FIRST_DAY = date(1900, 1, 1).toordinal()
_LAST_DAY = date(2099, 12, 31).toordinal()
_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_PATTERN = "|".join(f"{name[:3]}(?:{name[3:]})?" for name in _MONTHS)
_YEAR_PATTERN = r"(?:19|20)\d\d"

# Valid IPv4 octet values by digit count, and valid values for each part of an SSN.
_OCTET_RANGES_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_PART_RANGES = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)

# Access token prefixes of widely used services.
_TOKEN_PREFIX_PATTERN = (
    "AKIA|ASIA|AIza|gh[pousr]_|glpat-|[sr]k_(?:live|test)_|sk-|xox[abpr]-"
)

# Permuting a value takes quadratic time in its length, so longer secrets are split into chunks.
_SECRET_CHUNK_SIZE = 512

# Matches every line that contains a supported PII type, while ruling out most other lines.
_PII_PREFILTER_PATTERN = "[0-9@:=_-]|A(?:KIA|SIA|Iza)"

_SPANS_SCHEMA = "array<struct<kind: string, start: int, length: int>>"


def _replace_matches(value: str, pattern: str, replacements: list) -> str:
    """Replace each match of ``pattern`` in ``value`` with the next item of ``replacements``."""
    replacement_iter = iter(replacements)
    return re.sub(pattern, lambda _: str(next(replacement_iter)), value)


def _permute_characters(
    value: str, cipher: FeistelCipher, tweak: str, alphabets: tuple[str, ...]
) -> str:
    """Permute each character within its alphabet, leaving those outside ``alphabets`` unchanged."""
    char_alphabets = [
        next((alphabet for alphabet in alphabets if char in alphabet), char)
        for char in value
    ]
    return "".join(cipher.symbols(value, char_alphabets, tweak))


def _permute_case_insensitive(
    value: str, cipher: FeistelCipher, tweak: str, alphabets: tuple[str, ...]
) -> str:
    """Apply :func:`_permute_characters` case-insensitively, then restore the original casing."""
    lowered = "".join(char.lower() if char.isascii() else char for char in value)
    permuted = _permute_characters(lowered, cipher, tweak, alphabets)
    return "".join(
        new.upper() if old in ascii_uppercase else new
        for old, new in zip(value, permuted)
    )


def luhn_remainder(number: str) -> int:
    """Return the Luhn sum of a digit string modulo 10, which is 0 for a valid card number."""
    weighted = (int(digit) << i % 2 for i, digit in enumerate(reversed(number)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10


def _pseudonymize_account(value: str, cipher: FeistelCipher) -> str:
    """Pseudonymize an account number, preserving its Luhn remainder and therefore its validity."""
    number = re.sub(r"\D", "", value)
    payload = _permute_characters(number[:-1], cipher, "account", (digits,))
    check_digit = (luhn_remainder(number) - luhn_remainder(payload + "0")) % 10
    return _replace_matches(value, r"\d", [*payload, check_digit])


def _pseudonymize_card(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a card number. 16-digit numbers skip the Luhn check to cover mistyped cards."""
    number = re.sub(r"\D", "", value)
    return (
        _pseudonymize_account(value, cipher)
        if len(number) == 16 or not luhn_remainder(number)
        else None
    )


def _pseudonymize_iban(value: str, cipher: FeistelCipher) -> str | None:
    def compute_check_digits(account: str) -> str:
        number = "".join(str(int(char, 36)) for char in f"{account}{value[:2]}00")
        return f"{98 - int(number) % 97:02}"

    account = value[4:].replace(" ", "")
    if compute_check_digits(account) != value[2:4]:
        return None
    account = _permute_characters(
        account, cipher, f"iban {value[:2]}", (digits, ascii_uppercase)
    )
    return _replace_matches(
        value, r"\w", [*value[:2], *compute_check_digits(account), *account]
    )


def _pseudonymize_ssn(value: str, cipher: FeistelCipher) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if any(
        part not in valid_range for part, valid_range in zip(parts, _SSN_PART_RANGES)
    ):
        return None
    return "{:03}-{:02}-{:04}".format(*cipher.symbols(parts, _SSN_PART_RANGES, "ssn"))


def _pseudonymize_phone(value: str, cipher: FeistelCipher) -> str | None:
    """Permute only the last ten digits, so a number maps the same with or without a country code."""
    number = re.sub(r"\D", "", value)
    if not 8 <= len(number) <= 15:
        return None
    local_number = _permute_characters(number[-10:], cipher, "phone", (digits,))
    return _replace_matches(value, r"\d", [*number[:-10], *local_number])


def _pseudonymize_ipv4(value: str, cipher: FeistelCipher) -> str | None:
    parts = value.split(".")
    octets = [int(part) for part in parts]
    valid_ranges = [_OCTET_RANGES_BY_LENGTH[len(part)] for part in parts]
    if any(
        octet not in valid_range for octet, valid_range in zip(octets, valid_ranges)
    ):
        return None
    return ".".join(map(str, cipher.symbols(octets, valid_ranges, "ipv4")))


def _pseudonymize_ipv6(value: str, cipher: FeistelCipher) -> str:
    return _permute_case_insensitive(value, cipher, "ipv6", (digits, "abcdef"))


def _make_date_pseudonymizer(
    field_order: str,
) -> Callable[[str, FeistelCipher], str | None]:
    """Build a pseudonymizer for dates in ``field_order``. A date maps the same in every format."""

    def pseudonymize_date(value: str, cipher: FeistelCipher) -> str | None:
        parts = dict(zip(field_order, re.findall(r"\w+", value)))
        has_month_name = parts["m"].isalpha()
        month = (
            [name[:3] for name in _MONTHS].index(parts["m"][:3]) + 1
            if has_month_name
            else parts["m"]
        )
        try:
            ordinal = date(int(parts["y"]), int(month), int(parts["d"])).toordinal()
        except ValueError:
            return None
        n_days = _LAST_DAY - _FIRST_DAY + 1
        new_date = date.fromordinal(
            _FIRST_DAY + cipher.number(ordinal - _FIRST_DAY, n_days, "date")
        )
        width = 1 if has_month_name else min(len(parts["m"]), len(parts["d"]))
        new_parts = {
            "y": new_date.year,
            "m": f"{new_date.month:0{width}}",
            "d": f"{new_date.day:0{width}}",
        }
        if has_month_name:
            new_parts["m"] = _MONTHS[new_date.month - 1][
                : None if parts["m"] in _MONTHS else 3
            ]
        return _replace_matches(
            value, r"\w+", [new_parts[field] for field in field_order]
        )

    return pseudonymize_date


def _pseudonymize_slash_date(value: str, cipher: FeistelCipher) -> str | None:
    return _make_date_pseudonymizer("mdy")(value, cipher) or _make_date_pseudonymizer(
        "dmy"
    )(value, cipher)


def _pseudonymize_email(value: str, cipher: FeistelCipher) -> str:
    """Pseudonymize an email address, mapping domains consistently and preserving the TLD."""
    user, host = value.split("@")
    domain, tld = host.rsplit(".", 1)
    user = _permute_case_insensitive(
        user, cipher, f"user of .{tld.lower()}", (digits, ascii_lowercase)
    )
    return f"{user}@{_permute_case_insensitive(domain, cipher, 'domain', (digits, ascii_lowercase))}.{tld}"


def _pseudonymize_secret(value: str, cipher: FeistelCipher) -> str:
    """Pseudonymize a secret. Long secrets are split evenly into chunks, each with its own tweak."""
    prefix, secret = re.fullmatch(
        rf"([^:=]+[:=][ \"']*|{_TOKEN_PREFIX_PATTERN})(.*)", value
    ).groups()
    size = len(secret)
    if size <= _SECRET_CHUNK_SIZE:
        return prefix + _permute_characters(secret, cipher, "secret", _SECRET_ALPHABETS)
    n_chunks = -(-size // _SECRET_CHUNK_SIZE)
    chunks = (
        secret[size * i // n_chunks : size * (i + 1) // n_chunks]
        for i in range(n_chunks)
    )
    return prefix + "".join(
        _permute_characters(
            chunk, cipher, f"part {i} of secret {size}", _SECRET_ALPHABETS
        )
        for i, chunk in enumerate(chunks)
    )


# Hex letters have their own alphabets so that hex tokens remain valid hex.
_SECRET_ALPHABETS = (
    digits,
    "abcdef",
    "ABCDEF",
    ascii_lowercase[6:],
    ascii_uppercase[6:],
)

# (kind, pattern, pseudonymizer) in priority order. A pseudonymizer returns None for invalid values.
_PII_TYPES = (
    (
        "email",
        r"(?u:[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8})[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    (
        "secret",
        r"(?i:\w{0,24}?(?:token|secret|password|passwd|api[_-]?key|access[_-]?key))[\"']? ?"
        r"(?:= ?[\"']?|: ?[\"']|: ?(?=[\w+/-]*\d))[\w+/-]{8,}",
        _pseudonymize_secret,
    ),
    ("secret", rf"(?:{_TOKEN_PREFIX_PATTERN})[\w-]{{16,}}", _pseudonymize_secret),
    (
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?",
        _pseudonymize_iban,
    ),
    ("ip", r"(?<!\d\.)(?:\d{1,3}\.){3}\d{1,3}(?!\.\d)", _pseudonymize_ipv4),
    (
        "ip",
        r"(?i:(?:[\da-f]{1,4}:){7}[\da-f]{1,4}|(?:[\da-f]{1,4}:){2,6}(?::[\da-f]{1,4}){1,5})",
        _pseudonymize_ipv6,
    ),
    ("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    (
        "date",
        rf"{_YEAR_PATTERN}(?:-\d\d-\d\d|/\d\d/\d\d)",
        _make_date_pseudonymizer("ymd"),
    ),
    (
        "date",
        rf"\d\d?\.\d\d?\.{_YEAR_PATTERN}|\d\d? (?:{_MONTH_PATTERN}) {_YEAR_PATTERN}",
        _make_date_pseudonymizer("dmy"),
    ),
    (
        "date",
        rf"(?:{_MONTH_PATTERN}) \d\d?,? {_YEAR_PATTERN}",
        _make_date_pseudonymizer("mdy"),
    ),
    ("date", rf"\d\d?/\d\d?/{_YEAR_PATTERN}", _pseudonymize_slash_date),
    (
        "phone",
        r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}",
        _pseudonymize_phone,
    ),
    (
        "phone",
        r"\+(?:\d{1,4}[ .()-]{1,2}){0,3}\d{6,15}|\+\d(?:[ .()-]{0,2}\d){7,14}",
        _pseudonymize_phone,
    ),
    (
        "card",
        r"(?<!\d\.)\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    ("phone", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}", _pseudonymize_phone),
)

# A match must not be part of a longer word or number, but a date may be followed by "T" and a time.
_START = r"(?<![A-Za-z\d])"
_END = r"(?:(?![A-Za-z\d])|(?=T\d\d:))"
_PII_RULES = [
    (kind, re.compile(f"(?:{pattern}){_END}", re.ASCII), pseudonymizer)
    for kind, pattern, pseudonymizer in _PII_TYPES
]
_PII_CANDIDATE_REGEX = re.compile(
    f"{_START}(?:{'|'.join(rule[1].pattern for rule in _PII_RULES)})", re.ASCII
)
_PII_PREFILTER_REGEX = re.compile(_PII_PREFILTER_PATTERN)


def _match_pii_value(
    text: str, start: int, end: int, cipher: FeistelCipher
) -> tuple[str, int, str] | None:
    """Return the kind, end offset and pseudonym of the PII value at ``start``, or None.

    A match that fails validation is retried without its last space-separated group.
    """
    for kind, pattern, pseudonymizer in _PII_RULES:
        search_end = end
        while match := pattern.match(text, start, search_end):
            if pseudonym := pseudonymizer(match[0], cipher):
                return kind, match.end(), pseudonym
            search_end = max(text.rfind(" ", start, match.end()), start)
    return None


def pseudonymize_text(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymized text and the kind, start and length of each pseudonym in it."""
    parts = []
    spans = []
    input_pos = 0
    output_pos = 0
    line_end = 0
    while prefilter_match := _PII_PREFILTER_REGEX.search(text, line_end):
        search_pos = text.rfind("\n", 0, prefilter_match.start()) + 1
        line_end = text.find("\n", prefilter_match.start()) % (len(text) + 1)
        while candidate := _PII_CANDIDATE_REGEX.search(text, search_pos, line_end):
            search_pos = candidate.start() + 1
            if pii_match := _match_pii_value(text, candidate.start(), line_end, cipher):
                kind, search_pos, pseudonym = pii_match
                parts += text[input_pos : candidate.start()], pseudonym
                spans.append(
                    (kind, output_pos + candidate.start() - input_pos, len(pseudonym))
                )
                output_pos += candidate.start() - input_pos + len(pseudonym)
                input_pos = search_pos
    return "".join(parts) + text[input_pos:], spans


def _pseudonymize_column(text: Column, cipher: FeistelCipher) -> Column:
    """Return a struct of the pseudonymized ``text`` (null if no PII is found) and its ``spans``."""
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]
    )
    result_type = pa.struct([("text", pa.string()), ("spans", pa.list_(span_type))])

    @arrow_udf(f"text string, spans {_SPANS_SCHEMA}")
    def pseudonymize_udf(texts: pa.Array) -> pa.Array:
        results = (pseudonymize_text(text.as_py() or "", cipher) for text in texts)
        return pa.array(
            [(new_text if spans else None, spans) for new_text, spans in results],
            result_type,
        )

    return pseudonymize_udf(
        when(text.rlike(_PII_PREFILTER_PATTERN), make_valid_utf8(text))
    )


def pseudonymize(
    docs: DataFrame, key: bytes, spans_column: str | None = None
) -> DataFrame:
    """Replace PII in ``text`` with format-preserving pseudonyms, without a shuffle.

    Covers card numbers, IBANs, social security and phone numbers, IP addresses, dates, email
    addresses and secrets. For a given ``key``, a value always maps to the same pseudonym regardless
    of its separators, and distinct values never collide. If ``spans_column`` is set, that column is
    added or replaced with each pseudonym's kind, start and length in code points.

    All rows and columns are preserved, including duplicate rows. Null and empty texts, invalid
    values and non-PII text are unchanged. Texts are scanned in full regardless of length.
    """
    result = _pseudonymize_column(col("text"), FeistelCipher(key))
    extra_columns = {spans_column: result["spans"]} if spans_column else {}
    return docs.withColumns({"text": coalesce(result["text"], "text"), **extra_columns})


def depseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse :func:`pseudonymize` using the same key.

    Restored dates may differ in zero padding or month abbreviation. A day-first date with slashes
    only round-trips if its pseudonym cannot be parsed as month-first.
    """
    result = _pseudonymize_column(col("text"), FeistelCipher(key, step=-1))
    return docs.withColumn("text", coalesce(result["text"], "text"))
