"""Candidate span extraction and weak-supervision labelers for PII detection."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from docshred.llm.spans import RangeIndex

YES, ABSTAIN, NO = 1, 0, -1
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "name",
    "address",
    "birthdate",
    "ssn",
    "iban",
    "account",
    "telephone",
    "mailbox",
    "host",
)

_CONTEXT_LENGTH = 48
_CONTEXT_WORDS = 4

# Gazetteers: common person names and street words in English, German, French and Spanish, and non-person entity words.
GIVEN_NAMES = frozenset("""
    james john robert michael william david richard joseph thomas charles daniel matthew paul peter george
    mary patricia jennifer linda elizabeth barbara susan jessica sarah karen emma olivia alice jane laura emily
    hans klaus jürgen wolfgang stefan andreas ursula monika petra sabine
    jean pierre michel philippe nicolas jacques marie nathalie isabelle sophie camille
    josé antonio manuel francisco juan carlos javier luis maría maria carmen isabel lucía
    """.split())
FAMILY_NAMES = frozenset("""
    smith johnson williams brown jones miller davis wilson anderson taylor moore jackson thompson harris clark lewis
    müller schmidt schneider fischer weber meyer wagner becker schulz hoffmann
    martin bernard dubois durand leroy moreau dupont laurent lefebvre
    garcía garcia rodríguez rodriguez gonzález gonzalez fernández lópez lopez martínez martinez sánchez pérez gómez
    wang zhang kim nguyen patel singh khan
    """.split())
NON_PERSON_WORDS = frozenset(
    """inc ltd gmbh company corporation foundation university institute school bank press times license public general
    software version city county state states united new north south east west river lake park street avenue road
    airport hotel museum church""".split()
)
STREET_WORDS = frozenset(
    "street avenue road lane drive boulevard straße strasse weg platz allee rue chemin calle avenida paseo".split()
)
RESERVED_DOMAINS = (
    "example.com",
    "example.org",
    "example.net",
    ".example",
    ".invalid",
    ".test",
    ".localhost",
)
MAIL_PROVIDERS = frozenset(
    "gmail outlook hotmail yahoo icloud proton protonmail gmx orange".split()
)
TITLES = frozenset(
    "mr mrs ms dr prof herr frau mme mlle monsieur madame señor señora".split()
)

# Context keywords preceding a span: positive cues for each PII kind, and negative cues for non-personal numbers.
_MAIL_CUES = "email mail contact write courriel correo"
_PHONE_CUES = "phone tel telephone call mobile cell fax telefon téléphone teléfono"
_HOST_CUES = "ip ipv4 ipv6 host client address"
CUES = {
    kind: frozenset(words.split())
    for kind, words in {
        "email": _MAIL_CUES,
        "ip": _HOST_CUES,
        "card": "card visa mastercard amex kreditkarte carte tarjeta",
        "phone": _PHONE_CUES,
        "name": "name named dear signed regards sincerely patient customer contact nom nombre heiße appelle llamo",
        "address": "address lives live resides ship deliver adresse wohnt habite dirección vive",
        "birthdate": "born birth birthday dob geboren geburtsdatum né née naissance nacido nacida nacimiento",
        "ssn": "ssn social security",
        "iban": "iban account konto compte cuenta",
        "account": "account card passport iban konto reisepass compte passeport cuenta pasaporte",
        "telephone": _PHONE_CUES,
        "mailbox": _MAIL_CUES,
        "host": _HOST_CUES,
    }.items()
}
NEGATIVE_CUES = frozenset(
    "version release build isbn order invoice serial part sku tracking section published".split()
)


class Candidate(NamedTuple):
    kind: str
    start: int
    end: int
    value: str
    words: list[str]
    """Lowercased tokens of ``value``. ``before`` and ``after`` hold the lowercased context tokens."""
    before: list[str]
    after: list[str]


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _digits(value: str) -> str:
    return re.sub(r"[^0-9]+", "", value)


def _ip_kind(value: str) -> str | None:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return (
        "ip" if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets) else None
    )


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _number_kind(value: str) -> str | None:
    digits = _digits(value)
    if 13 <= len(digits) <= 19 and _passes_luhn(digits):
        return "card"
    return "account" if 8 <= len(digits) <= 24 else None


def _phone_kind(value: str) -> str | None:
    return "phone" if 9 <= len(_digits(value)) <= 15 else None


def _name_kind(value: str) -> str | None:
    return None if _words(value)[-1] in TITLES else "name"


class CandidateFinder(NamedTuple):
    """A rule that extracts the matches of ``pattern``, or of its capture group if it has one, as candidates.

    ``signs`` is a substring prefilter: the pattern only runs on texts that contain at least one of them.
    """

    pattern: re.Pattern
    kind: str | Callable[[str], str | None]
    signs: tuple[str, ...] = tuple("0123456789")


_UPPER = "[A-ZÀ-ÖØ-Þ]"
_LOWER = "[a-zß-öø-ÿ]"
_WORD = f"{_UPPER}{_LOWER}{{1,30}}+"
_FULL_NAME = (
    rf"{_UPPER}(?<!\w.){_LOWER}++(?: {_UPPER}\.)?(?: {_WORD}(?:-{_WORD})?\b){{1,3}}"
)
_NATIONAL_PHONE = (
    r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b|\b0(?:[ /]?[0-9]){8,11}\b"
)
_LOCAL_PART = "[A-Za-z0-9._%+-]++"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_DATES = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    r"[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}",
    r"[0-9]{1,2}\.? [^\W\d]{3,9} [0-9]{4}",
    rf"{_WORD} [0-9]{{1,2}}, [0-9]{{4}}",
)
_STREETS = (
    rf"[0-9]{{1,5}},? (?:(?:rue|avenue|boulevard|chemin) (?:de la |de |du |des )?)?{_WORD}(?: {_WORD}){{0,3}}",
    rf"(?:{_UPPER}{_LOWER}{{1,30}}(?:straße|strasse|weg|platz|allee)|(?:Calle|Avenida|Paseo) {_WORD},?) [0-9]{{1,4}}",
)

FINDERS = (
    # The second alternative consumes runs that start no address, keeping the scan linear without changing the matches.
    CandidateFinder(
        re.compile(
            rf"({_LOCAL_PART}@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|{_LOCAL_PART}"
        ),
        "email",
        ("@",),
    ),
    CandidateFinder(
        re.compile(r"([0-9]++\.[0-9]++\.[0-9]++\.[0-9]++)|[0-9]+"), _ip_kind
    ),
    CandidateFinder(re.compile(r"[0-9](?:[\x20-]?[0-9])++"), _number_kind),
    CandidateFinder(re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), _phone_kind, ("+",)),
    CandidateFinder(re.compile(_FULL_NAME), _name_kind, (" ",)),
    CandidateFinder(
        re.compile(rf"\b(?:Mrs?|Ms|Dr|Prof)\. ({_WORD})\b(?! {_UPPER})"),
        "name",
        ("Mr", "Ms.", "Dr.", "Prof."),
    ),
    CandidateFinder(re.compile(rf"\b(?:{'|'.join(_STREETS)})\b"), "address"),
    CandidateFinder(re.compile(rf"\b(?:{'|'.join(_DATES)})\b"), "birthdate"),
    CandidateFinder(re.compile(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"), "ssn"),
    CandidateFinder(
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
        "iban",
    ),
    CandidateFinder(re.compile(_NATIONAL_PHONE), "telephone"),
    CandidateFinder(
        re.compile(rf"({_LOCAL_PART}{_AT}[\w-]++(?:{_DOT}[\w-]++)++)|{_LOCAL_PART}"),
        "mailbox",
        ("[at]", "(at)"),
    ),
    CandidateFinder(
        re.compile(r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"),
        "host",
        (":",),
    ),
)


def find_candidates(text: str) -> list[Candidate]:
    """Return all base spans, plus the candidates of other kinds that do not overlap a base span."""

    def iter_matches() -> Iterator[tuple[str, int, int]]:
        has_marker = {
            markers: any(marker in text for marker in markers)
            for markers in {finder.signs for finder in FINDERS}
        }
        for pattern, kind_or_fn, markers in FINDERS:
            for match in pattern.finditer(text) if has_marker[markers] else ():
                value = match[pattern.groups]
                if value and (
                    kind := kind_or_fn(value) if callable(kind_or_fn) else kind_or_fn
                ):
                    yield kind, *match.span(pattern.groups)

    def build_candidate(kind: str, start: int, end: int) -> Candidate:
        before = _words(text[max(0, start - _CONTEXT_LENGTH) : start])[-_CONTEXT_WORDS:]
        after = _words(text[end : end + _CONTEXT_LENGTH])[:_CONTEXT_WORDS]
        return Candidate(
            kind, start, end, text[start:end], _words(text[start:end]), before, after
        )

    spans = list(iter_matches())
    base_index = RangeIndex(
        (start, end) for kind, start, end in spans if kind in BASE_KINDS
    )
    return [
        build_candidate(kind, *span)
        for kind, *span in spans
        if kind in BASE_KINDS or not base_index.overlaps(*span)
    ]


def _vote(condition: object, label: int, default: int = ABSTAIN) -> int:
    return label if condition else default


def strict_format(span: Candidate) -> int:
    """Regex: vote YES for high-precision formats, and NO for invalid SSNs."""
    if span.kind == "ssn":
        return _vote(
            re.fullmatch(r"(?!000|666|9)...-(?!00)..-(?!0000)....", span.value), YES, NO
        )
    if span.kind == "telephone":
        return _vote(
            re.fullmatch(r"\(?[2-9]..\W+[2-9]..\W....|0[1-9]( ..){4}", span.value), YES
        )
    return _vote(span.kind in (*BASE_KINDS, "mailbox"), YES)


def check_digits(span: Candidate) -> int:
    """Regex: vote on whether the checksum is valid. Card candidates have already passed the Luhn check."""
    if span.kind == "iban":
        iban = span.value.replace(" ", "")
        return _vote(
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1,
            YES,
            NO,
        )
    return _vote(span.kind == "card", YES)


def filler_digits(span: Candidate) -> int:
    """Regex: vote NO for placeholder numbers made of one repeated digit or sequential digits."""
    digits = _digits(span.value)
    return _vote(
        len(digits) >= 8 and (len(set(digits)) == 1 or digits in "01234567890"), NO
    )


def routable_address(span: Candidate) -> int:
    """Gazetteer: vote YES for public IP addresses, and NO for private, reserved or invalid ones, which are not PII."""
    if span.kind not in ("ip", "host"):
        return ABSTAIN
    try:
        return _vote(ipaddress.ip_address(span.value).is_global, YES, NO)
    except ValueError:
        return NO


def mail_domain(span: Candidate) -> int:
    """Gazetteer: vote YES for personal e-mail providers, and NO for reserved example domains."""
    if span.kind not in ("email", "mailbox"):
        return ABSTAIN
    return _vote(
        span.value.lower().endswith(RESERVED_DOMAINS),
        NO,
        _vote(MAIL_PROVIDERS & set(span.words), YES),
    )


def given_name(span: Candidate) -> int:
    """Gazetteer: vote YES if a known given name is followed by another word."""
    return _vote(span.kind == "name" and GIVEN_NAMES & set(span.words[:-1]), YES)


def family_name(span: Candidate) -> int:
    """Gazetteer: vote YES if the last word is a known family name."""
    return _vote(span.kind == "name" and span.words[-1] in FAMILY_NAMES, YES)


def other_proper_name(span: Candidate) -> int:
    """Gazetteer: vote NO for names of places, organisations and products."""
    return _vote(span.kind == "name" and NON_PERSON_WORDS & set(span.words), NO)


def street_word(span: Candidate) -> int:
    """Gazetteer: vote YES if an address contains a street word, alone or as the suffix of a German compound."""
    suffixes = ("straße", "strasse", "weg", "platz", "allee")
    return _vote(
        span.kind == "address"
        and any(w in STREET_WORDS or w.endswith(suffixes) for w in span.words),
        YES,
    )


def title_before(span: Candidate) -> int:
    """Context: vote YES if an honorific starts or precedes the name."""
    return _vote(
        span.kind == "name" and TITLES & {*span.before[-1:], *span.words[:-1]}, YES
    )


def cue_before(span: Candidate) -> int:
    """Context: vote YES if a preceding word or the span's first word is a cue for its PII kind."""
    return _vote(CUES[span.kind] & {*span.before, *span.words[:1]}, YES)


def counter_cue(span: Candidate) -> int:
    """Context: vote NO if either of the two preceding words is a negative cue. Does not apply to names."""
    return _vote(span.kind != "name" and NEGATIVE_CUES & set(span.before[-2:]), NO)


def bare_mention(span: Candidate) -> int:
    """Context: vote NO without supporting evidence, since most capitalised words, dates and numbers are not PII."""
    if span.kind not in ("name", "address", "birthdate", "account", "telephone"):
        return ABSTAIN
    positive_labelers = (
        strict_format,
        given_name,
        family_name,
        street_word,
        title_before,
        cue_before,
    )
    return _vote(all(labeler(span) != YES for labeler in positive_labelers), NO)


LABELERS = (
    strict_format,
    check_digits,
    filler_digits,
    routable_address,
    mail_domain,
    given_name,
    family_name,
    other_proper_name,
    street_word,
    title_before,
    cue_before,
    counter_cue,
    bare_mention,
)
