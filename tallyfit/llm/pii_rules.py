"""Rule-based PII detection in a single text, and mention extraction for bootstrapping.

All scans run in linear time, even on long runs of letters or digits.
"""

import math
import re
import string
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate

from tallyfit.llm.words import WORD_PATTERN

RULE_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Six or more contiguous characters, including a digit, an underscore or an at sign.
_IDENTIFIER = re.compile(r"(?<![\w@.+%-])(?=[\w.+%-]*?[0-9_@])[\w@+][\w@.+%-]{4,}\w")
IDENTIFIER_HINT = "[0-9_@]"

_HEXADECIMAL = re.compile(r"[0-9a-fA-F]{16,}")
_KEY_BITS_PER_CHARACTER = 3.1

_WORD = re.compile(WORD_PATTERN)
CUE_WORDS = 2
_CUE_WINDOW_SIZE = 80

# A token: grouped digits, or anything up to whitespace, a double quote or an angle bracket.
_RUN = re.compile(
    r"""(?:[^\s"<>:=]*+[:=])?[+(]{0,2}[0-9]++(?:[ ()./-]{1,2}[0-9]++\b)++[^\s"<>]*|[^\s"<>]+"""
)
_CASED_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F\s]+")
_SEPARATOR = re.compile(r"[\s\"<>:=]")
_OPENING = "'`([{‘“«:=,;"
_CLOSING = "'`)]}’”».,:;!?"

Span = tuple[str, int, int]


def find_rule_spans(text: str) -> list[Span]:
    """Return ``(kind, start, end)`` for the leftmost non-overlapping matches of each kind.

    A match that fails validation is dropped, and its substrings are not retried.
    """
    spans = [("email", start, end) for start, end in _find_emails(text)]
    rules = [
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ]
    for kind, pattern, is_valid in rules:
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def find_other_identifiers(text: str, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` for each identifier-like string that does not overlap ``spans``."""
    return exclude_overlapping(
        spans, (match.span() for match in _IDENTIFIER.finditer(text))
    )


def exclude_overlapping(
    spans: list[Span], candidates: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield the ``(start, end, ...)`` tuples in ``candidates`` that do not overlap ``spans``."""
    spans = sorted(spans, key=lambda span: span[1])
    starts = [start for _, start, _ in spans]
    max_ends = [0, *accumulate((end for _, _, end in spans), max)]
    return (
        candidate
        for candidate in candidates
        if max_ends[bisect_left(starts, candidate[1])] <= candidate[0]
    )


def cued_values(
    text: str, is_wanted: Callable[[str], bool]
) -> Iterator[tuple[int, int, str]]:
    """Yield ``(start, end, pattern)`` for free-form values next to patterns passing ``is_wanted``.

    Values that :func:`find_other_identifiers` already matches in full are skipped.
    """
    word_spans = [match.span() for match in _CASED_WORD.finditer(text)]
    lowercase_words = [text[start:end].lower() for start, end in word_spans]
    token_spans = [match.span() for match in _RUN.finditer(text)]

    def find_enclosing_token(word_index: int) -> tuple[int, int]:
        return token_spans[
            bisect_right(token_spans, (word_spans[word_index][0], len(text))) - 1
        ]

    def has_separator_before(word_index: int) -> bool:
        return bool(
            _SEPARATOR.search(
                text, word_spans[word_index - 1][1], word_spans[word_index][0]
            )
        )

    candidates = []
    for size in range(1, CUE_WORDS + 1):
        for cue_start in range(len(word_spans) - size + 1):
            cue_end = cue_start + size
            cue = " ".join(lowercase_words[cue_start : cue_start + size])
            if (
                cue_end < len(word_spans)
                and is_wanted(f"{cue} _")
                and has_separator_before(cue_end)
            ):
                start, end = find_enclosing_token(cue_end)
                candidates.append(
                    (
                        *_trim_punctuation(
                            text, max(start, word_spans[cue_end - 1][1]), end
                        ),
                        f"{cue} _",
                    )
                )
            if cue_start and is_wanted(f"_ {cue}") and has_separator_before(cue_start):
                start, end = find_enclosing_token(cue_start - 1)
                candidates.append(
                    (
                        *_trim_punctuation(
                            text, start, min(end, word_spans[cue_start][0])
                        ),
                        f"_ {cue}",
                    )
                )
    for start, end, pattern in candidates:
        if _CASED_WORD.search(_IDENTIFIER.sub("", text[start:end], count=1)):
            yield start, end, pattern


def known_values(
    text: str, is_wanted: Callable[[str], bool]
) -> Iterator[tuple[int, int, str]]:
    """Yield ``(start, end, value)`` for each standalone token that passes ``is_wanted``."""
    for match in _RUN.finditer(text):
        start, end = _trim_punctuation(text, *match.span())
        if is_wanted(text[start:end]):
            yield start, end, text[start:end]


def looks_like_key(value: str) -> bool:
    """Return whether ``value`` is a long hexadecimal string with high Shannon entropy."""
    if not _HEXADECIMAL.fullmatch(value) or value.isdigit():
        return False
    probabilities = [count / len(value) for count in Counter(value.lower()).values()]
    return -sum(p * math.log2(p) for p in probabilities) >= _KEY_BITS_PER_CHARACTER


def extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return patterns of the words before and after a span, e.g. ``call me _`` and ``_ today``."""
    before = _WORD.findall(text[max(start - _CUE_WINDOW_SIZE, 0) : start].lower())[
        -CUE_WORDS:
    ]
    after = _WORD.findall(text[end : end + _CUE_WINDOW_SIZE].lower())[:CUE_WORDS]
    return [" ".join([*before[n:], "_"]) for n in range(len(before))] + [
        " ".join(["_", *after[: n + 1]]) for n in range(len(after))
    ]


def _trim_punctuation(text: str, start: int, end: int) -> tuple[int, int]:
    """Trim punctuation around a span, keeping a leading parenthesis that closes inside it."""
    right_trimmed = text[start:end].rstrip(_CLOSING)
    value = right_trimmed.lstrip(
        _OPENING.replace("(", "") if ")" in right_trimmed else _OPENING
    )
    return start + len(right_trimmed) - len(value), start + len(right_trimmed)


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by matching each domain, then scanning backward for the local part."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")[::-1]
    if not 16 <= len(digits) <= 19:
        return False
    luhn_doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + sum(luhn_doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15
