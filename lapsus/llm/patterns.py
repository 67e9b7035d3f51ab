"""Typed spans found by patterns: leftmost, non-overlapping per kind, in code points, end exclusive."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

Span = tuple[str, int, int]

#: The part of an address before its @, and the rest.
MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")

ASSIGN = re.compile(r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII)
#: One of these is in every text that assigns a secret, once A-Z are lower case.
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def email_spans(text: str) -> list[Span]:
    """E-mail addresses, in time linear in the text."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in MAILBOX:
            start -= 1
        host = MAIL_HOST.match(text, at) if start < at else None
        if host:
            done = host.end()
            found.append(("email", start, done))
        at = text.find("@", max(at + 1, done))
    return found


def is_octet(digits: str) -> bool:
    return len(digits := digits.lstrip("0")) < 4 and int(digits or 0) <= 255


def personal_spans(text: str) -> list[Span]:
    """Addresses, IPv4 numbers, payment cards and phone numbers."""
    found = email_spans(text)
    if not DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(map(is_octet, m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = NOT_DIGITS.sub("", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGITS.sub("", m[0])) <= 15]
    return found


def secret_spans(text: str) -> list[Span]:
    """Assigned secrets, access keys and long hexadecimal strings."""
    found: list[Span] = []
    folded = text.lower() if "=" in text or ":" in text else ""
    if any(word in folded for word in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def listed(spans: Iterable[Span], kinds: tuple[str, ...]) -> str:
    """kind:start:end by start, then by the order of `kinds`, comma-joined."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2])))


def digest(spans: str) -> str:
    """Lower-case SHA-256 of a list of spans."""
    return hashlib.sha256(spans.encode()).hexdigest()


def replaced(text: str, spans: Iterable[Span], mark: str = "<{}>") -> str:
    """The text with each span (overlapping ones joined) replaced by its kind in angle brackets."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], mark.format(kind)]
        done = max(done, end)
    return "".join(out) + text[done:]
