"""Detect standard PII formats using regex patterns and digit validation."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimsift.llm.span_tagger import Span

# The regex for each kind. Their order breaks ties between spans with the same start offset.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

_LEADING_CHAR_CLASS_RE = re.compile(r"\[[^]]+\](?=\+)")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def find_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    """Return each text's leftmost non-overlapping matches per pattern that pass ``is_valid``.

    An invalid match is not retried with a shorter substring. Null text has no spans.
    """
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, pattern in PATTERNS.items():
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, pattern).fill_null(False)
        ):
            matches = _iter_matches(pattern, texts[row].as_py())
            spans_by_row[row] += [
                Span(kind, *match.span())
                for match in matches
                if is_valid(kind, match[0])
            ]
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def is_valid(kind: str, value: str) -> bool:
    """Check that an IP address has four octets of at most 255, a card number has 14 to 19 digits
    and passes the Luhn check, or a phone number has 10 to 15 digits."""
    digits = _NOT_DIGITS.sub("", value)
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in _NOT_DIGITS.split(value)]
        return len(octets) == 4 and all(
            len(octet) < 4 and int(octet or 0) < 256 for octet in octets
        )
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
    return kind != "phone" or 10 <= len(digits) <= 15


def luhn_sum(digits: str) -> int:
    """Return the digit sum after doubling every second digit from the right."""
    return sum(
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(digits[::-1])
    )


def _iter_matches(pattern: str, text: str) -> Iterator[re.Match]:
    """Yield matches like ``finditer``, but in linear time: a pattern that starts with a repeated
    character class is tried only at the start of such a run or at the end of the previous match.
    """
    leading_class = _LEADING_CHAR_CLASS_RE.match(pattern)
    regex = re.compile(pattern)
    guarded_regex = re.compile(
        f"(?<!{leading_class[0]}){pattern}" if leading_class else pattern
    )
    end = 0
    while match := regex.match(text, end) or guarded_regex.search(text, end):
        yield match
        end = match.end()
