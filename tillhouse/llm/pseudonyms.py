"""Format-preserving pseudonymisation of personal data (PII).

Each format has a regex and a validation rule. A keyed permutation maps each valid value to another
valid value of the same format. Equal values therefore get the same pseudonym across all documents,
regardless of punctuation, distinct values never collide, and no lookup table or shuffle is needed.
"""

import re
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from string import ascii_lowercase, digits

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, length, lit

from tillhouse.llm.feistel import FeistelCipher
from tillhouse.llm.frames import limit_arrow_batch_size, unwrap_rows, wrap_rows

MONTHS = "January February March April May June July August September October November December".split()
# Valid IPv4 octet ranges, keyed by digit count.
OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

_SPANS = "array<struct<kind: string, start: int, end: int>>"
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def pseudonymise(
    docs: DataFrame,
    key: bytes,
    *,
    spans: str | None = "pseudonyms",
    restore: bool = False,
) -> DataFrame:
    """Replace PII in ``text``, recording each replacement's kind, start and end in the column named by ``spans``.

    Supported kinds are email (local part only), iban, card, ssn, phone, ipv4 and date. Check digits are
    recomputed, and dates stay within their decade. Matches that fail validation are left unchanged,
    except that phone numbers with a country code or a bracketed area code are replaced even if they are
    outside the numbering plan. Pass ``restore`` with the same key to recover the original values.

    Rows are processed independently, so duplicate rows get identical results and empty input gives
    empty output. Texts are never truncated; null and empty texts are unchanged and have no spans.
    All other columns pass through, including nulls, except that ``n_chars`` is adjusted by the change
    in text length and an existing column named by ``spans`` is overwritten.
    """
    if not key:
        raise ValueError("Pseudonyms need a secret key")
    limit_arrow_batch_size(docs.sparkSession)
    cipher = FeistelCipher(key, backwards=restore)

    @arrow_udf(f"text string, spans {_SPANS}")
    def pseudonymise_batch(texts: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, "[0-9@]")
        ).to_pylist():
            text, text_spans = replace_values(texts[row].as_py(), cipher)
            results[row] = (text, text_spans) if text_spans else None
        return pa.array(results, _RESULT_TYPE)

    old_text = col("original.text")
    new_text = col("change.text")
    updated = col("original").withField("text", coalesce(new_text, old_text))
    if "n_chars" in docs.columns:
        length_delta = coalesce(length(new_text) - length(old_text), lit(0))
        updated = updated.withField("n_chars", col("original.n_chars") + length_delta)
    extra_columns = (
        {spans: coalesce("change.spans", array().cast(_SPANS))} if spans else {}
    )
    wrapped_df = wrap_rows(docs, pseudonymise_batch("text").alias("change"))
    return unwrap_rows(
        wrapped_df.withColumns({"original": updated, **extra_columns}), *extra_columns
    )


def replace_values(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with PII replaced and the replacements' spans. Overlaps are resolved in ``FORMATS`` order."""
    replaced_mask = bytearray(len(text))
    replacements = []
    for kind, pattern, replacer in FORMATS:
        match = pattern.search(text)
        while match:
            start, end = match.span()
            replacement = (
                None if any(replaced_mask[start:end]) else replacer(match, cipher)
            )
            if replacement is not None:
                replaced_mask[start:end] = b"\1" * (end - start)
                replacements.append((start, end, kind, replacement))
            match = pattern.search(text, start + 1 if replacement is None else end)

    parts, spans, cursor, offset = [], [], 0, 0
    for start, end, kind, replacement in sorted(replacements):
        parts += text[cursor:start], replacement
        spans.append((kind, start + offset, start + offset + len(replacement)))
        cursor = end
        offset = offset + len(replacement) - (end - start)
    return "".join(parts) + text[cursor:], spans


def _replace_email(match: re.Match, cipher: FeistelCipher) -> str | None:
    local, domain = match[0].split("@")
    symbols = _normalize_alphanumeric(local)
    return (
        f"{_apply_format(local, _permute_symbols(symbols, cipher, domain.lower()))}@{domain}"
        if symbols
        else None
    )


def _replace_iban(match: re.Match, cipher: FeistelCipher) -> str | None:
    def compute_check_digits(account: str) -> str:
        return f"{98 - int(''.join(str(int(symbol, 36)) for symbol in account + country + '00')) % 97:02}"

    symbols = _normalize_alphanumeric(match[0])
    country, account = symbols[:2], symbols[4:]
    if len(account) < 11 or symbols[2:4] != compute_check_digits(account):
        return None
    account = _permute_symbols(account, cipher, f"iban {country}")
    return _apply_format(match[0], country + compute_check_digits(account) + account)


def _replace_card(match: re.Match, cipher: FeistelCipher) -> str | None:
    def compute_luhn_digit(payload: str) -> str:
        weighted = (
            int(digit) * (2 - position % 2)
            for position, digit in enumerate(reversed(payload))
        )
        return str(-sum(value // 10 + value % 10 for value in weighted) % 10)

    number = _normalize_alphanumeric(match[0])
    if number[-1] != compute_luhn_digit(number[:-1]):
        return None
    network = number[:2]
    payload = network + _permute_symbols(number[2:-1], cipher, f"card {network}")
    return _apply_format(match[0], payload + compute_luhn_digit(payload))


def _make_digit_replacer(
    valid_pattern: str, tweak: str, unmistakable: str = ""
) -> Callable[[re.Match, FeistelCipher], str | None]:
    """Build a replacer that permutes the ``number`` group, cycle-walking until it matches ``valid_pattern`` again.

    Invalid numbers are replaced only if the match contains a character from ``unmistakable``, and stay invalid.
    """

    def is_valid(number: str) -> bool:
        return re.fullmatch(valid_pattern, number) is not None

    def replace(match: re.Match, cipher: FeistelCipher) -> str | None:
        number = _normalize_alphanumeric(match["number"])
        was_valid = is_valid(number)
        if not was_valid and set(unmistakable).isdisjoint(match[0]):
            return None
        while is_valid(number := _permute_symbols(number, cipher, tweak)) != was_valid:
            continue
        return match[0].removesuffix(match["number"]) + _apply_format(
            match["number"], number
        )

    return replace


def _replace_international_phone(match: re.Match, cipher: FeistelCipher) -> str:
    number = _normalize_alphanumeric(match[0])
    region = number[:2]
    return _apply_format(
        match[0], region + _permute_symbols(number[2:], cipher, f"phone {region}")
    )


def _replace_ipv4(match: re.Match, cipher: FeistelCipher) -> str | None:
    parts = match[0].split(".")
    octets = [int(part) for part in parts]
    domains = [OCTETS[len(part)] for part in parts]
    if any(octet not in domain for octet, domain in zip(octets, domains)):
        return None
    return ".".join(map(str, cipher.permute_fields(octets, domains, "ipv4")))


def _replace_date(match: re.Match, cipher: FeistelCipher) -> str | None:
    has_month_name = match["month"] in MONTHS
    year = int(match["year"])
    month = MONTHS.index(match["month"]) + 1 if has_month_name else int(match["month"])
    try:
        old_date = date(year, month, int(match["day"]))
    except ValueError:
        return None
    decade = date(year - year % 10, 1, 1)
    days_in_decade = (decade.replace(year=decade.year + 10) - decade).days
    new_date = decade + timedelta(
        cipher.permute((old_date - decade).days, days_in_decade, f"date {decade.year}")
    )

    text = match[0]
    for part in sorted(("year", "month", "day"), key=match.start, reverse=True):
        width = (
            1
            if has_month_name and not match[part].startswith("0")
            else len(match[part])
        )
        value = (
            MONTHS[new_date.month - 1]
            if has_month_name and part == "month"
            else f"{getattr(new_date, part):0{width}}"
        )
        text = (
            text[: match.start(part) - match.start()]
            + value
            + text[match.end(part) - match.start() :]
        )
    return text


def _normalize_alphanumeric(value: str) -> str:
    """Strip everything except ASCII letters and digits, and lowercase the result."""
    return re.sub("[^A-Za-z0-9]", "", value).lower()


def _apply_format(template: str, symbols: Iterable[str]) -> str:
    """Format ``symbols`` with the punctuation and letter case of ``template``."""
    chars = iter(symbols)
    return re.sub(
        "[A-Za-z0-9]",
        lambda match: next(chars).upper() if match[0].isupper() else next(chars),
        template,
    )


def _permute_symbols(symbols: str, cipher: FeistelCipher, tweak: str) -> str:
    alphabets = [digits if symbol in digits else ascii_lowercase for symbol in symbols]
    return "".join(cipher.permute_fields(symbols, alphabets, tweak))


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    """Compile ``pattern`` so that it cannot start mid-word or match inside a longer dotted or dashed number."""
    return re.compile(rf"(?<![A-Za-z0-9])(?<!\d[.-])(?:{pattern})(?![.-]?\d)", re.ASCII)


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME = f"(?P<month>{'|'.join(MONTHS)})"
_replace_north_american_phone = _make_digit_replacer(
    r"[2-9]\d\d[2-9]\d{6}", "phone 1", unmistakable="+("
)
_replace_ssn = _make_digit_replacer(r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}", "ssn")

# (kind, pattern, replacer) in order of precedence. Slash-separated dates are parsed month-first when valid.
FORMATS = (
    (
        "email",
        re.compile(r"(?<![\w%+-])[\w.%+-]{1,64}+@[\w-]++(?:\.[\w-]++)+"),
        _replace_email,
    ),
    (
        "iban",
        _compile_with_boundaries(
            r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d[A-Z0-9]{0,2})?)\b"
        ),
        _replace_iban,
    ),
    ("card", _compile_with_boundaries(r"(?<!\+)[2-6]\d{12,18}"), _replace_card),
    (
        "card",
        _compile_with_boundaries(
            r"(?<!\+)[2-6]\d{3}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})"
        ),
        _replace_card,
    ),
    ("ssn", _compile_with_boundaries(r"(?P<number>\d{3}-\d\d-\d{4})"), _replace_ssn),
    (
        "phone",
        _compile_with_boundaries(r"\+1(?P<number>\d{10})"),
        _replace_north_american_phone,
    ),
    (
        "phone",
        _compile_with_boundaries(
            r"(?:\+?1[ .-]?)?(?P<number>(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})"
        ),
        _replace_north_american_phone,
    ),
    ("ipv4", _compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), _replace_ipv4),
    (
        "date",
        _compile_with_boundaries(rf"{_YEAR}([-/]){_MONTH}\2{_DAY}"),
        _replace_date,
    ),
    ("date", _compile_with_boundaries(rf"{_MONTH}/{_DAY}/{_YEAR}"), _replace_date),
    (
        "date",
        _compile_with_boundaries(rf"{_DAY}([./-]){_MONTH}\2{_YEAR}"),
        _replace_date,
    ),
    (
        "date",
        _compile_with_boundaries(rf"{_MONTH_NAME} {_DAY},? {_YEAR}"),
        _replace_date,
    ),
    ("date", _compile_with_boundaries(rf"{_DAY} {_MONTH_NAME} {_YEAR}"), _replace_date),
    (
        "phone",
        _compile_with_boundaries(r"\+[2-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d"),
        _replace_international_phone,
    ),
)
