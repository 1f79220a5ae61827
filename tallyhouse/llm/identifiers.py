"""Detect identifiers and candidate identifiers in a single text, and extract their context patterns."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import regex

# Label for negative examples: strings that look like identifiers but are known not to be.
HARMLESS = "harmless"
MIN_LENGTH = 6
CONTEXT_CHARACTERS = 40


class Span(NamedTuple):
    """A labelled text range in code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in value.split(".")]
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Every known format contains a digit or an at sign, and has spaces only between digit groups.
PREFILTER_PATTERN = re.compile(r"[0-9@][^ ]*+(?:[ ().-]++[0-9][^ ]*+)*+")

# Pattern and validator for each kind that can be detected without context. The lookbehinds do not affect the
# matches: they stop the regex engine from retrying at every character of a long run of letters or digits.
DETECTORS = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
        ),
        bool,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": (regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"), _is_card),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}

# Matches a name with an at sign, digit groups, or an ASCII alphanumeric word with at least one digit.
CANDIDATE_PATTERN = regex.compile(
    r"(?<!\w)(?:[\w.-]{0,64}+@\w++"
    r"|\+?\(?[0-9]++(?:(?:\) ?|[ .-])\(?[0-9]++)+(?!\w)"
    r"|(?=[A-Za-z_./-]{0,40}+[0-9])[A-Za-z0-9]++(?:[_./-][A-Za-z0-9]++)*+)"
)
# Dates, year ranges, decimal amounts, and version numbers.
NEGATIVE_EXAMPLE_PATTERN = regex.compile(
    r"(?:19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d|(?:19|20)\d\d-(?:19|20)\d\d"
    r"|\d+\.\d\d?|v?\d\d?(?:\.\d+){2,3}"
)
# Field names that indicate the kind of the following value, as in ``password: ...``.
FIELD_NAME_PATTERN = regex.compile(
    r"(?i)(?<![a-z])(?:(?P<secret>token|secret|password|passwd|api[ _-]?key)|(?P<national_id>ssn|passport)"
    r"""|(?P<account>iban|account[ _-]number))["']? ?[:=] ?["']?\Z"""
)
SEPARATOR_PATTERN = re.compile(r"""[:=] ?(["']?)""")
# Value patterns keyed by opening quote. Without a closing quote, match one word excluding trailing punctuation.
FIELD_WORD_PATTERN = r"""[^\s"']*[^\s"'.,;:)\]}>]"""
FIELD_VALUE_PATTERNS = {"": re.compile(FIELD_WORD_PATTERN)} | {
    quote: re.compile(rf"[^{quote}\n]++(?={quote}(?!\w))|{FIELD_WORD_PATTERN}")
    for quote in "\"'"
}
WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}_]"
INSIDE_WORD_PATTERN = regex.compile(f"(?<={WORD_CHAR_PATTERN}){WORD_CHAR_PATTERN}")
TOKEN_PATTERN = regex.compile(r"\w+|\S")
CHAR_RUN_PATTERN = regex.compile(
    r"(?P<x>(?=\d*+[A-Za-z])[A-Za-z0-9]{16,})|(?P<d>\d+)|(?P<a>[A-Za-z]+)"
)


def find_base_spans(text: str) -> list[Span]:
    """Return each detector's leftmost non-overlapping matches that pass validation. Different kinds may overlap."""
    return _find_base_spans_in_regions(text, _find_candidate_regions(text))


def mentions(text: str, values: Iterable[str] = ()) -> list[dict]:
    """Return mentions for the base spans and all other candidates.

    A candidate matches an identifier pattern, follows a field name, or is one of the known ``values``.
    ``label`` is inferred from this text alone, and is ``None`` if unknown.
    """
    regions = _find_candidate_regions(text)
    base_spans = _find_base_spans_in_regions(text, regions)
    results = [
        _build_mention(text, start, end, kind, True) for kind, start, end in base_spans
    ]
    merged_spans = list(merge_spans(base_spans))
    pattern_spans = (
        match.span() for match in _find_matches(CANDIDATE_PATTERN, text, regions)
    )
    candidates = {
        (start, end)
        for start, end in chain(pattern_spans, _find_field_values(text))
        if end - start >= MIN_LENGTH
    }
    for start, end in sorted(candidates.union(_find_occurrences(text, values))):
        insertion_index = bisect_left(merged_spans, end, key=lambda span: span.start)
        if insertion_index and merged_spans[insertion_index - 1].end > start:
            continue
        label = _infer_field_kind(text, start) or (
            HARMLESS if NEGATIVE_EXAMPLE_PATTERN.fullmatch(text[start:end]) else None
        )
        results.append(_build_mention(text, start, end, label, False))
    return results


def merge_spans(spans: Iterable[Span]) -> Iterator[Span]:
    """Yield spans in order, merging overlapping spans and keeping the kind of the first."""
    current = None
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if current and span.start < current.end:
            current = current._replace(end=max(current.end, span.end))
            continue
        if current:
            yield current
        current = span
    if current:
        yield current


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with a placeholder such as ``[EMAIL]``.

    Two adjacent numbers can fail validation as a single match, so the first becomes detectable only after
    the second is masked. The result is therefore rescanned until no base spans remain.
    """
    while spans:
        parts, last_end = [], 0
        for kind, start, end in merge_spans(spans):
            parts += [text[last_end:start], f"[{kind.upper()}]"]
            last_end = end
        text = "".join(parts) + text[last_end:]
        spans = find_base_spans(text)
    return text


def _find_candidate_regions(text: str) -> list[tuple[int, int]]:
    """Return the regions that could contain an identifier. Searching only these is many times faster on prose."""
    regions = (
        (text.rfind(" ", 0, match.start()) + 1, match.end())
        for match in PREFILTER_PATTERN.finditer(text)
    )
    return [(start, end) for start, end in regions if end - start >= len("a@b.c")]


def _find_matches(
    pattern: regex.Pattern, text: str, regions: list[tuple[int, int]]
) -> Iterator[regex.Match]:
    return (
        match for start, end in regions for match in pattern.finditer(text, start, end)
    )


def _infer_field_kind(text: str, start: int) -> str | None:
    """Infer the kind of the value at ``start`` from the preceding field name, if any."""
    field_match = FIELD_NAME_PATTERN.search(
        text[max(0, start - CONTEXT_CHARACTERS) : start]
    )
    return field_match.lastgroup if field_match else None


def _find_field_values(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each value after a known field name, regardless of its format."""
    last_end = 0
    for separator in SEPARATOR_PATTERN.finditer(text):
        start = separator.end()
        if (
            start >= last_end
            and _infer_field_kind(text, start)
            and (value := FIELD_VALUE_PATTERNS[separator[1]].match(text, start))
        ):
            last_end = value.end()
            yield start, last_end


def _find_occurrences(text: str, values: Iterable[str]) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of every whole-word occurrence of each value."""
    for value in values:
        start = -1
        while (start := text.find(value, start + 1)) >= 0:
            if not INSIDE_WORD_PATTERN.match(
                text, start
            ) and not INSIDE_WORD_PATTERN.match(text, start + len(value)):
                yield start, start + len(value)


def _find_base_spans_in_regions(
    text: str, regions: list[tuple[int, int]]
) -> list[Span]:
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in DETECTORS.items()
        for match in _find_matches(pattern, text, regions)
        if is_valid(match[0])
    ]


def _build_mention(
    text: str, start: int, end: int, label: str | None, is_base: bool
) -> dict:
    """Build a mention record with its context patterns.

    One-token contexts are paired with the value's exact shape, and two-token contexts with its coarse type or ``any``.
    """
    value = text[start:end]
    left_tokens = TOKEN_PATTERN.findall(
        text[max(0, start - CONTEXT_CHARACTERS) : start].lower()
    )[-2:]
    right_tokens = TOKEN_PATTERN.findall(text[end : end + CONTEXT_CHARACTERS].lower())[
        :1
    ]
    shape = CHAR_RUN_PATTERN.sub(
        lambda match: f"{match.lastgroup}{len(match[0])}", value
    )
    coarse_type = (
        "address"
        if "@" in value
        else "number" if value.lower() == value.upper() else "code"
    )
    patterns = [f"{token} <{shape}>" for token in left_tokens[-1:]] + [
        f"<{shape}> {token}" for token in right_tokens
    ]
    if len(left_tokens) == 2:
        patterns += [
            f"{' '.join(left_tokens)} <{slot}>" for slot in (coarse_type, "any")
        ]
    return {
        "value": value,
        "start": start,
        "end": end,
        "label": label,
        "is_base": is_base,
        "patterns": patterns,
    }
