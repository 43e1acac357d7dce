"""Detect identifiers in a single text. Every scan runs in time linear in the text length."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

# Kinds whose format can be validated, in tie-break order for spans with the same start.
SEED_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a number. Trying those positions would take quadratic time.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
# A token containing a digit or an at sign, plus any digit groups that follow it.
_CANDIDATE = re.compile(
    r"(?<![\w.+(-])(?:[^\W0-9]|[.+(-])*[0-9@][\w@.:/%()+-]*(?: \(?[0-9][0-9().-]*)*"
)
_MIN_CANDIDATE_LENGTH = 6
_WORD = re.compile(r"\w+")
_CONTEXT_CHARACTERS = 48


class Span(NamedTuple):
    """The code point range [`start`, `end`). `kind` is None for an unclassified candidate."""

    start: int
    end: int
    kind: str | None


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan back for its mailbox, so long words are read only once."""
    cursor = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        if start < domain.start():
            yield Span(start, domain.end(), "email")
            cursor = domain.end()
        else:
            cursor = domain.start() + 1


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT.findall(found))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= len(_DIGIT.findall(found)) <= 15


def find_seed_spans(text: str) -> list[Span]:
    """Return each kind's leftmost, non-overlapping matches that pass validation.

    Spans of different kinds may overlap.
    """
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in detectors:
        matches = pattern.finditer(text)
        spans += [Span(*match.span(), kind) for match in matches if is_valid(match[0])]
    return spans


def find_candidate_spans(text: str, seeds: list[Span]) -> Iterator[Span]:
    """Yield identifier-like spans that do not overlap any seed."""
    cursor = 0
    for seed in [*sorted(seeds), Span(len(text), len(text), None)]:
        for match in _CANDIDATE.finditer(text, cursor, max(cursor, seed.start)):
            length = len(match[0].rstrip(".:/%()+-"))
            if length >= _MIN_CANDIDATE_LENGTH:
                yield Span(match.start(), match.start() + length, None)
        cursor = max(cursor, seed.end)


def context_patterns(text: str, span: Span) -> list[str]:
    """Return the lexical patterns around a span, such as "call * now", where `*` is the span."""
    before = _WORD.findall(
        text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start].lower()
    )
    after = _WORD.findall(text[span.end : span.end + _CONTEXT_CHARACTERS].lower())
    return [
        " ".join([*before[len(before) - n_before :], "*", *after[:n_after]])
        for n_before, n_after in ((1, 0), (2, 0), (1, 1), (0, 2))
        if n_before <= len(before) and n_after <= len(after)
    ]
