"""Patterns for each kind of PII, and the labeling functions that vote on candidate spans."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

YES, ABSTAIN, NO = 1, 0, -1
LABELERS = ("pattern", "boundary", "gazetteer", "context")

_CONTEXT_CHARACTERS = 32

# Common given names, honorifics, and capitalized stopwords that rule out a person's name.
_GIVEN_NAMES = frozenset(
    """alice andrew anna barbara carlos carmen charles claire daniel david elizabeth emily emma hans
    james javier jean jennifer john jose joseph juan julia klaus laura linda lisa luis maria marie
    mark mary michael patricia paul peter pierre richard robert sarah sophie stefan susan thomas
    william""".split()
)
_TITLES = "mr mrs ms miss dr prof herr frau monsieur madame señor señora dear"
_NAME_STOPWORDS = frozenset(
    "avenue company general inc license ltd new public road street the united university".split()
)
# Common top-level domains, card issuer prefixes, and well-known API key prefixes.
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk")
_CARD_ISSUERS = (
    "34",
    "35",
    "36",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
_KEY_PREFIXES = (
    "AKIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
_STREET_TYPES = (
    "Street",
    "St",
    "Road",
    "Rd",
    "Avenue",
    "Ave",
    "Lane",
    "Drive",
    "Boulevard",
)
# Cue words indicating that the following number or code is not PII.
_NON_PII_CUES = "version release build commit hash checksum isbn order invoice serial section license"

_CAPITALISED = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++"
_EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
_EMAIL_HERE = re.compile(_EMAIL)
_EMAIL_LATER = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL}")


class Candidate(NamedTuple):
    """A span in code points with one vote per labeler. ``certain`` spans are always accepted."""

    kind: str
    start: int
    end: int
    certain: bool
    votes: tuple[int, ...]


@dataclass(frozen=True)
class Finder:
    """Detector for one format of a PII kind.

    ``find`` yields matches and runs only on texts that match the ``trigger`` regex. ``pattern`` and
    ``gazetteer`` vote on the matched text, and ``cues`` are words that typically precede it.
    Matches from a ``strict`` finder are marked ``certain`` if ``pattern`` votes ``YES``.
    """

    kind: str
    trigger: str
    find: Callable[[str], Iterator[re.Match]]
    pattern: Callable[[str], int]
    gazetteer: Callable[[str], int]
    cues: str
    strict: bool = False

    @cached_property
    def _announcers(self) -> dict[str, int]:
        return dict.fromkeys(_NON_PII_CUES.split(), NO) | dict.fromkeys(
            self.cues.split(), YES
        )

    def candidates(self, text: str) -> Iterator[Candidate]:
        for match in self.find(text):
            start, end = match.span()
            pattern_vote = self.pattern(match[0])
            splits_word = (
                text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
            )
            prefix = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
            votes = (
                pattern_vote,
                NO * splits_word,
                self.gazetteer(match[0]),
                self._context(prefix),
            )
            yield Candidate(
                self.kind, start, end, self.strict and pattern_vote == YES, votes
            )

    def _context(self, prefix: str) -> int:
        """Return the vote of the nearest cue among the three preceding words, or abstain."""
        words = reversed(re.findall(r"[^\W\d_]+", prefix.lower())[-3:])
        return next(
            (self._announcers[word] for word in words if word in self._announcers),
            ABSTAIN,
        )


def find_candidates(text: str) -> list[Candidate]:
    """Return all candidate PII spans, sorted by start offset and then in ``KINDS`` order."""
    matched_triggers = {trigger for trigger in _TRIGGERS if re.search(trigger, text)}
    finders = [finder for finder in _FINDERS if finder.trigger in matched_triggers]
    candidates = [
        candidate for finder in finders for candidate in finder.candidates(text)
    ]
    return sorted(candidates, key=lambda span: (span.start, KINDS.index(span.kind)))


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield leftmost matches in linear time, trying only word starts and the last match's end."""
    position = 0
    while match := _EMAIL_HERE.match(text, position) or _EMAIL_LATER.search(
        text, position
    ):
        yield match
        position = match.end()


def _make_matcher(pattern: str, least: int = 1) -> Callable[[str], Iterator[re.Match]]:
    """Build a function that yields regex matches with a minimum length of ``least`` characters."""
    compiled = re.compile(pattern)
    return lambda text: (
        match for match in compiled.finditer(text) if len(match[0]) >= least
    )


def _extract_digits(span: str) -> str:
    return re.sub("[^0-9]", "", span)


def _vote(yes: object = False, no: object = False) -> int:
    return NO if no else YES if yes else ABSTAIN


def _binary_vote(valid: object) -> int:
    return YES if valid else NO


def _is_card(span: str) -> bool:
    digits = _extract_digits(span)[::-1]
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0


def _is_ip(span: str) -> bool:
    octets = (octet.lstrip("0") for octet in span.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(span: str) -> bool:
    """Return whether the span is a valid, non-multicast IPv6 address."""
    try:
        return not ipaddress.IPv6Address(span).is_multicast
    except ValueError:
        return False


def _is_iban(span: str) -> bool:
    code = span.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in code[4:] + code[:4])
    return len(code) >= 15 and int(number) % 97 == 1


def _looks_random(span: str) -> bool:
    return len(span) >= 24 and all(
        re.search(regex, span) for regex in ("[a-z]", "[A-Z]", "[0-9]")
    )


def _vote_on_domain(span: str) -> int:
    return _vote(yes=re.split(r"\W", span.lower())[-1] in _TOP_LEVEL_DOMAINS)


def _vote_on_issuer(span: str) -> int:
    return _binary_vote(_extract_digits(span).startswith(_CARD_ISSUERS))


def _vote_on_name(span: str) -> int:
    words = span.lower().split()
    return _vote(
        yes=_GIVEN_NAMES.intersection(words[:-1]),
        no=_NAME_STOPWORDS.intersection(words),
    )


_MAIL_CUES = "mail email mailto contact write"
_IP_CUES = "ip ipv address host server client"
_CARD_CUES = "card credit debit visa mastercard karte carte tarjeta"
_PHONE_CUES = "phone tel telephone telefon téléphone teléfono mobile cell fax call"
_NO_TITLE = "".join(rf"(?<!\b{title.capitalize()})" for title in _TITLES.split())

_FINDERS = (
    Finder(
        "email",
        "@",
        _find_emails,
        _binary_vote,
        _vote_on_domain,
        _MAIL_CUES,
        strict=True,
    ),
    Finder(
        "email",
        trigger=r"at[\])]",
        find=_make_matcher(
            r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++((\.| ?[\[(]dot[\])] ?)\w++)+"
        ),
        pattern=_binary_vote,
        gazetteer=_vote_on_domain,
        cues=_MAIL_CUES,
    ),
    Finder(
        "ip",
        trigger="[0-9]",
        find=_make_matcher(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        pattern=lambda span: _binary_vote(_is_ip(span)),
        gazetteer=lambda span: _vote(no=span.startswith(("0.", "127.", "255."))),
        cues=_IP_CUES,
        strict=True,
    ),
    Finder(
        "ip",
        trigger=":[0-9A-Fa-f]{0,4}:",
        find=_make_matcher(
            r"(?i)(?<!\w)[0-9a-f]{1,4}+(?:::?[0-9a-f]{1,4}+){2,7}+(?!:?\w)"
        ),
        pattern=lambda span: _binary_vote(_is_ipv6(span)),
        gazetteer=lambda span: _vote(no=span.lower().startswith(("0:", "fe80:"))),
        cues=_IP_CUES,
    ),
    Finder(
        "card",
        trigger="[0-9]",
        find=_make_matcher(r"[0-9](?:[ -]?[0-9])++", least=13),
        pattern=lambda span: _binary_vote(_is_card(span)),
        gazetteer=_vote_on_issuer,
        cues=_CARD_CUES,
        strict=True,
    ),
    # Catch a card number adjacent to another number, which the strict regex merges into one match.
    Finder(
        "card",
        trigger="[0-9]",
        find=_make_matcher(
            r"(?<![0-9])([0-9]{14,19}|[0-9]{4}([ -][0-9]{4}){3})(?![0-9])"
        ),
        pattern=lambda span: _binary_vote(_is_card(span)),
        gazetteer=_vote_on_issuer,
        cues=_CARD_CUES,
    ),
    Finder(
        "phone",
        trigger="[0-9]",
        find=_make_matcher(r"\+[0-9][ ().0-9-]+[0-9]"),
        pattern=lambda span: _binary_vote(10 <= len(_extract_digits(span)) <= 15),
        gazetteer=lambda span: _binary_vote(not span.startswith("+0")),
        cues=_PHONE_CUES,
        strict=True,
    ),
    Finder(
        "phone",
        trigger="[0-9]",
        find=_make_matcher(r"(\([0-9]{3}\) ?|[0-9]{3,4}[ ./-])[0-9]{3}[ .-]?[0-9]{4}"),
        pattern=lambda span: _vote(
            yes=re.fullmatch(r"(\(\d{3}\) |\d{3}-)\d{3}-\d{4}", span)
        ),
        gazetteer=lambda span: _vote(
            no=_extract_digits(span).startswith(("800", "877", "888", "0800"))
        ),
        cues=_PHONE_CUES,
    ),
    Finder(
        "national_id",
        trigger="[0-9]",
        find=_make_matcher(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        pattern=lambda span: _binary_vote(
            not re.search("^(000|666|9)|-00-|0000$", span)
        ),
        gazetteer=lambda span: ABSTAIN,
        cues="ssn social security taxpayer id",
    ),
    Finder(
        "bank_account",
        trigger="[A-Z][A-Z][0-9]",
        find=_make_matcher(
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3}|[A-Z0-9]{1,3})?\b"
        ),
        pattern=lambda span: _binary_vote(_is_iban(span)),
        gazetteer=lambda span: ABSTAIN,
        cues="iban account bank konto compte cuenta",
    ),
    Finder(
        "secret",
        trigger="[0-9]",
        find=_make_matcher(
            r"(?a)(?<![\w-])(?=[\w-]*?[0-9])(?=[\w-]*?[A-Za-z])[\w-]{8,}+"
        ),
        pattern=lambda span: _vote(yes=_looks_random(span)),
        gazetteer=lambda span: _vote(yes=span.startswith(_KEY_PREFIXES)),
        cues="password passwd pwd passwort secret token key bearer",
    ),
    Finder(
        "address",
        trigger="[0-9]",
        find=_make_matcher(rf"(?<![0-9])[0-9]{{1,5}}( {_CAPITALISED}){{2,4}}"),
        pattern=lambda span: ABSTAIN,
        gazetteer=lambda span: _vote(yes=span.split()[-1] in _STREET_TYPES),
        cues="address lives living resides",
    ),
    Finder(
        "name",
        trigger=" ",
        find=_make_matcher(
            rf"{_CAPITALISED}(?= [A-ZÀ-Þ]){_NO_TITLE}( {_CAPITALISED}){{1,2}}"
        ),
        pattern=lambda span: _vote(no=len(set(span.split())) < len(span.split())),
        gazetteer=_vote_on_name,
        cues=f"{_TITLES} name signed sincerely regards",
    ),
)
_TRIGGERS = {finder.trigger for finder in _FINDERS}

KINDS = tuple(dict.fromkeys(finder.kind for finder in _FINDERS))
STRICT_KINDS = tuple(finder.kind for finder in _FINDERS if finder.strict)
