"""Expressions that decode raw CSV lines and parse their fields into typed values.

Every ``parse_*`` function returns null for invalid input. Callers distinguish missing values from
invalid ones by checking whether the input itself was null.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    conv,
    decode,
    format_number,
    format_string,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from mixprep.functions.numbers import finite_or_null

Parser = Callable[[Column], Column]

LATIN_1 = "ISO-8859-1"
WINDOWS_1252 = "windows-1252"
ESCAPED = "unicode_escape"

# Field values that are treated as null.
MISSING_TEXTS = ("", "NA")

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# The content of a quoted field. Possessive quantifiers keep matching linear on very long lines.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_FIELD_CONTENT = f'"?+((?<="){_QUOTED_TEXT}|[^,]*+)"?+,'

# Single-character backslash escapes and the characters they decode to.
_ESCAPE_SIGNS = "abfnrtv\\'\""
_ESCAPE_MEANINGS = "\a\b\f\n\r\t\v\\'\""
_OCTAL_ESCAPE = r"\\[0-7]{1,3}"
_HEX_ESCAPE = r"\\(?:x\p{XDigit}{2}|u\p{XDigit}{4}|U\p{XDigit}{8})"
_SURROGATE_PAIR = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_ESCAPE_OR_TEXT = rf"(?s)[^\\]++|{_SURROGATE_PAIR}|{_HEX_ESCAPE}|{_OCTAL_ESCAPE}|\\.?"


def strip_byte_order_mark(line: Column) -> Column:
    """Remove the leading UTF-8 byte-order mark from a binary line, if present."""
    has_bom = substring(line, 1, len(_BYTE_ORDER_MARK)) == lit(_BYTE_ORDER_MARK)
    return when(has_bom, substr(line, lit(len(_BYTE_ORDER_MARK) + 1))).otherwise(line)


def decode_line(line: Column, charset: Column) -> Column:
    """Decode as Latin-1 if ``charset`` is Latin-1, else as UTF-8. Invalid bytes become U+FFFD."""
    as_utf8 = make_valid_utf8(line.cast("string"))
    return when(charset == LATIN_1, decode(line, LATIN_1)).otherwise(as_utf8)


def windows_1252_as_utf8(line: Column) -> Column:
    """Transcode Windows-1252 bytes to UTF-8. Unassigned bytes become U+FFFD.

    Spreadsheets on Windows write this encoding. It matches Latin-1, except that characters such as
    the euro sign, dashes and curly quotes replace the C1 control codes.
    """
    control_bytes = bytes(range(0x80, 0xA0))
    translation = control_bytes.decode("latin-1"), control_bytes.decode(
        WINDOWS_1252, "replace"
    )
    return translate(decode(line, LATIN_1), *translation).cast("binary")


def escaped_as_utf8(line: Column) -> Column:
    """Transcode Latin-1 bytes with Python-style backslash escapes to UTF-8.

    A surrogate pair decodes to a single character, and invalid code points become U+FFFD. Any other
    backslash sequence, including a named Unicode escape, is left unchanged.
    """

    def decode_token(token: Column) -> Column:
        escape_body = substr(token, lit(2))
        digits = translate(token, "\\xuU", "")
        code_point = (
            when(_full_match(token, _HEX_ESCAPE), conv(digits, 16, 10))
            .when(_full_match(token, _OCTAL_ESCAPE), conv(digits, 8, 10))
            .cast("bigint")
        )
        return (
            when(~token.startswith("\\"), token)
            .when(
                escape_body.isin(*_ESCAPE_SIGNS),
                translate(escape_body, _ESCAPE_SIGNS, _ESCAPE_MEANINGS),
            )
            .when(
                _full_match(token, _SURROGATE_PAIR), decode(unhex(digits), "UTF-16BE")
            )
            .when(code_point.isNull(), token)
            .when(
                code_point.between(0xD800, 0xDFFF) | (code_point > 0x10FFFF), "\ufffd"
            )
            .otherwise(
                decode(unhex(format_string("0000FEFF%08X", code_point)), "UTF-32")
            )
        )

    tokens = regexp_extract_all(decode(line, LATIN_1), lit(_ESCAPE_OR_TEXT), 0)
    return array_join(transform(tokens, decode_token), "").cast("binary")


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip enclosing quotes; null if the quoting is malformed.

    Embedded quotes stay doubled. Only text fields can contain them, so only those need ``unescape``.
    """
    quote_aware_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_CONTENT))
    has_valid_quoting = _full_match(line, f"{_FIELD}(?:,{_FIELD})*+")
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, quote_aware_fields
    )


def unescape(field: Column) -> Column:
    """Unescape the doubled quotes in a field returned by ``split_fields``."""
    return replace(field, lit('""'), lit('"'))


def null_if_missing(text: Column) -> Column:
    """Replace the missing-value markers in ``MISSING_TEXTS`` with null."""
    return when(~text.isin(*MISSING_TEXTS), text)


def parse_text(text: Column) -> Column:
    """Return the text unchanged."""
    return text


def parse_date(text: Column) -> Column:
    """Parse a valid date in year-month-day, year/month/day or month/day/year format."""
    year, month_or_day = r"(?!0000)\d{4}", r"\d\d?"
    is_year_first = _full_match(text, rf"{year}([-/]){month_or_day}\1{month_or_day}")
    is_month_first = _full_match(text, f"{month_or_day}/{month_or_day}/{year}")
    return (
        when(is_year_first, replace(text, lit("/"), lit("-")))
        .when(is_month_first, regexp_replace(text, r"(\d+)/(\d+)/(\d+)", "$3-$1-$2"))
        .try_cast("date")
    )


def parse_money(text: Column) -> Column:
    """An amount that fits ``decimal(18,2)`` without losing a digit."""
    return when(_full_match(text, r"-?\d++(?:\.\d\d?+0*+)?"), text).try_cast(
        "decimal(18,2)"
    )


def parse_bigint(text: Column) -> Column:
    """Parse a 64-bit integer, allowing an all-zero fractional part such as ``12.00``."""
    return _extract_integer_part(text).try_cast("bigint")


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer, allowing an all-zero fractional part such as ``12.00``."""
    return _extract_integer_part(text).try_cast("int")


def parse_flag(text: Column) -> Column:
    """Parse an integer, ``TRUE`` (1) or ``FALSE`` (0)."""
    return when(text == "TRUE", 1).when(text == "FALSE", 0).otherwise(parse_int(text))


def parse_double(text: Column) -> Column:
    """Parse a finite number in plain decimal notation."""
    number = text.try_cast("double")
    return when(
        _full_match(text, r"-?\d++(?:\.\d++)?") & (F.abs(number) < float("inf")), number
    )


def with_exponents(parse: Parser) -> Parser:
    """Extend ``parse`` to scientific notation (``1e+05``). Values must still fit the type exactly."""
    if parse in (parse_text, parse_date):
        return parse

    def parse_number(text: Column) -> Column:
        is_scientific = _full_match(text, r"-?\d++(?:\.\d++)?[eE][-+]?0*\d{1,3}")
        if parse is parse_double:
            return when(
                is_scientific, finite_or_null(text.try_cast("double"))
            ).otherwise(parse(text))
        decimal_text = replace(
            format_number(text.try_cast("decimal(22,2)"), 2), lit(","), lit("")
        )
        is_lossless = _significant_digits(decimal_text) == _significant_digits(text)
        return when(is_scientific, when(is_lossless, parse(decimal_text))).otherwise(
            parse(text)
        )

    return parse_number


def _significant_digits(number: Column) -> Column:
    return btrim(regexp_replace(number, r"[-.]|[eE].*", ""), lit("0"))


def _extract_integer_part(text: Column) -> Column:
    return when(_full_match(text, r"-?\d++(?:\.0++)?"), substring_index(text, ".", 1))


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
