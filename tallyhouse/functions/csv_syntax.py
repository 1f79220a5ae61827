"""Regex-based parsing of CSV text stored in a column.

Outside quotes, commas delimit fields and LF or CRLF delimits records. A field that starts with a quote
extends to its closing quote or the end of the input, and a doubled quote inside it is an escaped quote.
Other quotes and all backslashes are literal. All quantifiers are possessive, so matching takes linear
time and constant stack space regardless of field length.
"""

from __future__ import annotations

# Tokens that represent a missing value in the exports.
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
UNQUOTED_TEXT_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"?+)?+{UNQUOTED_TEXT_PATTERN}'


def null_if_missing(text: str) -> str:
    """Return SQL that maps empty strings and ``NULL_TOKENS`` to null, leaving other values unchanged."""
    return f"CASE WHEN {text} NOT IN {('', *NULL_TOKENS)!r} THEN {text} END"


def split_records(content: str) -> str:
    """Return SQL that splits a file into an array of records, dropping the byte-order mark and empty lines."""
    without_bom = rf"regexp_replace({content}, r'\A\uFEFF', '')"
    return rf"array_remove(regexp_extract_all({without_bom}, r'({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)(?:\r?\n|\z)'), '')"


def parse_fields(record: str) -> str:
    """Return SQL that parses a record into an array of unquoted, unescaped fields."""
    quoted_pattern = rf"""r'(?s)\A"({QUOTED_TEXT_PATTERN})"?+(.*)'"""
    unquoted = f"""replace(regexp_extract(field, {quoted_pattern}, 1), '""', '"') || regexp_extract(field, {quoted_pattern}, 2)"""
    fields = f"regexp_extract_all(',' || {record}, r',({FIELD_PATTERN})')"
    unquoted_fields = f"""transform({fields}, field -> if(startswith(field, '"'), {unquoted}, field))"""
    return f"""if(contains({record}, '"'), {unquoted_fields}, split({record}, ','))"""


def has_unclosed_quote(line: str) -> str:
    """Return SQL that checks whether the first line of a record ends inside a quoted field."""
    closed_field_pattern = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,'
    return rf"""(contains({line}, '"') AND {line} RLIKE r'\A(?:{closed_field_pattern})*+"{QUOTED_TEXT_PATTERN}\z')"""


def is_blank(line: str) -> str:
    """Return SQL that checks for a whitespace-only line. Most lines start with a visible character and skip the trim."""
    return rf"({line} < '!' AND btrim({line}, ' \t\r') = '')"
