"""Generate labelled examples by inserting synthetic PII into passages from an unlabelled corpus.

Values cover both standard formats and those the regex patterns miss, such as obfuscated addresses
and national phone numbers. Dates, prices and similar values are inserted as unlabelled negatives.
"""

import re
import string
from collections.abc import Sequence
from random import Random

from claimsift.llm.pii_patterns import luhn_sum
from claimsift.llm.span_tagger import Example, Span

# Template placeholders: 9 is a digit, {w} a word, {b} a number below 256, {h} hex digits and {k} an
# alphanumeric key. The label covers the text between < and > if present, otherwise the whole value.
_PII_TEMPLATES = {
    "email": [
        "{w}@{w}.com",
        "{w}.{w}@{w}.org",
        "{w}.99@{w}9.{w}.net",
        "{w}_{w}9@{w}-{w}.co.uk",
        "{w}[at]{w}[dot]com",
        "{w}.{w} [at] {w} [dot] org",
        "{w}99 [at] {w}.com",
        "{w}(at){w}.de",
        "{w}.{w} (at) {w} (dot) com",
    ],
    "ip": ["{b}.{b}.{b}.{b}", "<{b}.{b}.{b}.{b}>:9999", "{b}[.]{b}[.]{b}[.]{b}"],
    "card": [
        "9999999999999999",
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999.9999.9999.9999",
    ],
    "phone": [
        "+1 (999) 999-9999",
        "+99 99 9999 9999",
        "+99999999999",
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "099 9999 9999",
    ],
    "secret": [
        'token = "<{h}>"',
        'secret = "<{k}>"',
        "api_key=<{k}>",
        "key: '<{h}>'",
        "Bearer <{k}>",
    ],
}
_NON_PII_TEMPLATES = [
    "9",
    "99%",
    "9999",
    "(9999)",
    "9999-9999",
    "999999",
    "9999-99-99",
    "99.99.9999",
    "99/99/9999 99:99",
    "$9,999.99",
    "999 999",
    "9.99999",
    "v9.99.9",
    "[99]",
    "@{w}",
    "{w}.com",
    "https://www.{w}.org/{w}/999",
    '{w} = "{w}"',
    "{w}_{w}({w})",
    "({w})",
    "at {w}",
    "commit {h}",
]
_FILLER_TEXT = "Please write to the office, or call us at any time. It is open on most days of the week."

# Matches corpus words to drop because they could be real PII, which would be left unlabelled.
_POSSIBLE_PII_RE = re.compile(r"[0-9@]")
_PLACEHOLDER = re.compile(r"9|\{[wbhk]\}")


def generate_synthetic_examples(
    passages: Sequence[str], count: int = 6000, seed: int = 0
) -> list[Example]:
    """Return ``count`` examples, each a short passage excerpt with a synthetic value inserted."""
    rng = Random(seed)
    word_lists = (
        [word for word in text.split(" ") if not _POSSIBLE_PII_RE.search(word)]
        for text in passages
    )
    contexts = [words for words in word_lists if words] + [_FILLER_TEXT.split()]
    return [_generate_example(rng.choice(contexts), rng) for _ in range(count)]


def _generate_example(words: list[str], rng: Random) -> Example:
    kind = rng.choice([*_PII_TEMPLATES, *[None] * 5])
    template = rng.choice(_PII_TEMPLATES[kind] if kind else _NON_PII_TEMPLATES)
    rendered = _PLACEHOLDER.sub(
        lambda match: _fill_placeholder(match[0], rng), template
    )
    prefix, value, suffix = (
        re.split("[<>]", rendered) if "<" in template else ("", rendered, "")
    )
    if kind == "card":
        value = value[:-1] + str(-luhn_sum(re.sub(r"\D", "", value[:-1]) + "0") % 10)
    insert_at = rng.randrange(len(words) + 1)
    before = " ".join(
        [*words[max(insert_at - rng.randrange(8), 0) : insert_at], prefix]
    )
    after = " ".join(words[insert_at : insert_at + rng.randrange(8)])
    separator = rng.choice([" ", " ", ". ", ", ", "\n"])
    text = before + value + suffix + (after and separator + after)
    return text, [Span(kind, len(before), len(before) + len(value))] if kind else []


def _fill_placeholder(placeholder: str, rng: Random) -> str:
    if placeholder == "{b}":
        return str(rng.randrange(rng.choice([16, 256, 256])))
    alphabet, min_length, max_length = {
        "9": (string.digits, 1, 1),
        "{w}": (string.ascii_lowercase + "aeiou" * 2, 2, 9),
        "{h}": (string.hexdigits[:16], 24, 44),
        "{k}": (string.ascii_letters + string.digits * 2, 20, 44),
    }[placeholder]
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
