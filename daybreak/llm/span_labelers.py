"""Spans that may be personal data, and the three labelers that vote on them: regex, gazetteer and context."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import regex

FOR, ABSTAIN, AGAINST = 1, 0, -1
LABELERS = ("regex", "gazetteer", "context")
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "iban",
    "national_id",
    "credential",
    "birth_date",
    "address",
    "name",
)


@dataclass(frozen=True)
class CandidateSpan:
    """A span in code points, with the end excluded. A `base` span is personal data whatever the votes say."""

    kind: str
    start: int
    end: int
    base: bool


@dataclass(frozen=True)
class PatternMatcher:
    """A pattern for one kind. It is only run on texts that match `clue`, and matches that fail `check` are dropped."""

    kind: str
    clue: str
    # Quoted, because finders are pickled for the tasks and this class cannot be.
    pattern: "regex.Pattern"
    check: Callable[[str], bool] = bool
    base: bool = False


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip(value: str) -> bool:
    return all(
        len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255
        for part in value.split(".")
    )


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    if not 14 <= len(digits) <= 19:
        return False
    return (
        sum(sum(divmod(int(digit) * (1 + i % 2), 10)) for i, digit in enumerate(digits))
        % 10
        == 0
    )


def _is_phone(value: str) -> bool:
    return 10 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _is_key_like(value: str) -> bool:
    return value.startswith(KEY_PREFIXES) or bool(
        re.search("[0-9]", value) and re.search("[A-Za-z]", value)
    )


def _compile_with_boundaries(pattern: str) -> regex.Pattern:
    """A pattern that does not match inside a longer word or number."""
    return regex.compile(rf"(?<![\w+-])(?:{pattern})(?![\w-])")


# Gazetteers: the starts of well-known access keys and card numbers, and short word lists in lower case.
KEY_PREFIXES = ("AIza", "AKIA", "ghp_", "sk_live_", "xoxb-")
CARD_ISSUERS = (
    "30",
    "34",
    "35",
    "36",
    "37",
    "38",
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
GIVEN_NAMES = frozenset(
    """ahmed alice ana andreas anna antonio barbara carlos carmen catherine charles daniel david elizabeth emma
    francisco françois hans isabel james jean jennifer john josé juan julia klaus laura linda luis manuel maria marie
    mary michael michel mohammed monika nathalie olivia patricia paul peter philippe pierre richard robert sarah sophie
    stefan susan thomas ursula wei william wolfgang""".split()
)
SURNAMES = frozenset(
    """becker bernard brown davis dubois durand fernández fischer garcía gonzález johnson jones lópez martin martínez
    meyer miller moreau müller rodríguez schmidt schneider smith taylor wagner wang weber williams wilson""".split()
)
ORGANIZATION_WORDS = frozenset(
    "company corporation foundation inc institute license ltd public saint university".split()
)
STREET_TYPES = frozenset(
    "avenue boulevard court drive lane place road rue square street way".split()
)
FILE_EXTENSIONS = frozenset("css gif jpeg jpg js png svg webp".split())
EMAIL_TLDS = frozenset("com de edu es eu fr gov io net org uk".split())

# Words that announce each kind, and words that announce something impersonal.
CONTEXT_CUES = {
    "email": {"contact", "correo", "courriel", "email", "mail", "write"},
    "ip": {"address", "client", "host", "ip", "login"},
    "card": {"card", "carte", "credit", "karte", "mastercard", "tarjeta", "visa"},
    "phone": {
        "call",
        "fax",
        "mobile",
        "phone",
        "tel",
        "telefon",
        "teléfono",
        "téléphone",
    },
    "iban": {"account", "compte", "cuenta", "iban", "konto"},
    "national_id": {"security", "social", "ssn", "taxpayer"},
    "credential": {
        "bearer",
        "contraseña",
        "key",
        "passwd",
        "password",
        "passwort",
        "secret",
        "token",
    },
    "birth_date": {
        "birth",
        "birthday",
        "born",
        "dob",
        "geboren",
        "nacida",
        "nacido",
        "né",
        "née",
    },
    "address": {"address", "adresse", "dirección", "lives", "resides", "ship"},
    "name": {
        "dear",
        "dr",
        "frau",
        "herr",
        "madame",
        "monsieur",
        "mr",
        "mrs",
        "ms",
        "name",
        "señor",
        "señora",
    },
}
NON_PII_CUES = {
    "build",
    "checksum",
    "commit",
    "invoice",
    "isbn",
    "licensed",
    "order",
    "released",
    "version",
}
CONTEXT_CHARS, CONTEXT_WORDS = 48, 3

# `(*SKIP)` resumes after a run that led nowhere. That finds the same matches and keeps long runs linear.
DIGIT, CAPITALISED = "[0-9]", r"\p{Lu}\p{Ll}++"
KEY_PREFILTER_PATTERN = "|".join([*"0123456789", *map(re.escape, KEY_PREFIXES)])
PATTERN_MATCHERS = (
    PatternMatcher(
        "email",
        "@",
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        base=True,
    ),
    PatternMatcher(
        "ip",
        DIGIT,
        regex.compile(r"[0-9]+(*SKIP)\.[0-9]++\.[0-9]++\.[0-9]+"),
        _is_ip,
        base=True,
    ),
    PatternMatcher(
        "card", DIGIT, regex.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card, base=True
    ),
    PatternMatcher(
        "phone", DIGIT, regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone, base=True
    ),
    PatternMatcher(
        "email",
        r"\[at\]",
        _compile_with_boundaries(
            r"[\w.+-]{1,64} ?\[at\] ?[\w-]++(?:(?: ?\[dot\] ?|\.)[\w-]++)+"
        ),
    ),
    PatternMatcher(
        "ip",
        DIGIT,
        _compile_with_boundaries(r"(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}"),
    ),
    PatternMatcher(
        "phone",
        DIGIT,
        _compile_with_boundaries(
            r"(?:\([0-9]{3,5}\) ?|[0-9]{3,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{4}"
        ),
    ),
    PatternMatcher(
        "iban",
        DIGIT,
        _compile_with_boundaries(
            r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?"
        ),
        _is_iban,
    ),
    PatternMatcher(
        "national_id", DIGIT, _compile_with_boundaries(r"[0-9]{3}-[0-9]{2}-[0-9]{4}")
    ),
    PatternMatcher(
        "credential",
        KEY_PREFILTER_PATTERN,
        _compile_with_boundaries(r"[A-Za-z0-9_-]{12,}+"),
        _is_key_like,
    ),
    PatternMatcher(
        "birth_date",
        DIGIT,
        _compile_with_boundaries(
            r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}"
        ),
    ),
    PatternMatcher(
        "address",
        DIGIT,
        _compile_with_boundaries(rf"[0-9]{{1,5}}(?: {CAPITALISED}){{2,3}}"),
    ),
    PatternMatcher(
        "name", "", regex.compile(rf"\p{{Lu}}(?<!\w.)\p{{Ll}}++ {CAPITALISED}(?!\w)")
    ),
)
# The usual layout of each kind that has one.
FORMAT_PATTERNS = {
    "email": re.compile(r"\w[\w.+-]{0,63} ?(@|\[at\]).{1,253}[A-Za-z]{2}"),
    "ip": re.compile(r"[1-9][0-9]{0,2}(\.(0|[1-9][0-9]{0,2})){3}|[23].{3}:.*"),
    "card": re.compile(r"[0-9]+|[0-9]{4}([ -][0-9]{3,6})+"),
    "phone": re.compile(r"\+[1-9].*|\([2-9][0-9]{2}\) ?[0-9]{3}-[0-9]{4}"),
    "iban": re.compile(r"\w+|(\w{4} )+\w{1,4}"),
    "national_id": re.compile(r"(?!000|666|9)...-(?!00)..-(?!0000)...."),
    "credential": re.compile(r"AKIA[A-Z0-9]{16}|AIza[\w-]{35}|ghp_\w{36}"),
}


def find_candidates(text: str) -> Iterator[CandidateSpan]:
    """Every finder's leftmost non-overlapping matches. Names may overlap, as a sentence can start just before one."""
    clues = {
        clue
        for clue in {finder.clue for finder in PATTERN_MATCHERS}
        if re.search(clue, text)
    }
    for finder in PATTERN_MATCHERS:
        if finder.clue in clues:
            for match in finder.pattern.finditer(
                text, overlapped=finder.kind == "name"
            ):
                if finder.check(match[0]):
                    yield CandidateSpan(finder.kind, *match.span(), finder.base)


def apply_labelers(text: str, span: CandidateSpan) -> tuple[int, int, int]:
    """The votes of the `LABELERS`."""
    value = text[span.start : span.end]
    before = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    return (
        _regex_vote(span.kind, value),
        _gazetteer_vote(span.kind, value),
        _context_vote(span.kind, before),
    )


def _vote(in_favour: object, against: object) -> int:
    return AGAINST if against else FOR if in_favour else ABSTAIN


def _regex_vote(kind: str, value: str) -> int:
    usual = kind in FORMAT_PATTERNS and FORMAT_PATTERNS[kind].fullmatch(value)
    must_be_usual = kind in ("email", "ip", "card", "national_id")
    stutters = kind == "name" and re.fullmatch(r"(\w+) \1", value)
    return _vote(usual, stutters or (must_be_usual and not usual))


def _gazetteer_vote(kind: str, value: str) -> int:
    words = re.findall(r"\w+", value.lower()) or [""]
    match kind:
        case "email":
            return _vote(words[-1] in EMAIL_TLDS, words[-1] in FILE_EXTENSIONS)
        case "ip":
            return _vote(
                False, value.startswith(("0.", "10.", "127.", "192.168.", "255."))
            )
        case "card":
            return _vote(True, not value.startswith(CARD_ISSUERS))
        case "credential":
            return _vote(value.startswith(KEY_PREFIXES), False)
        case "address":
            return _vote(STREET_TYPES.intersection(words), False)
        case "name":
            return _vote(
                words[0] in GIVEN_NAMES or words[-1] in SURNAMES,
                ORGANIZATION_WORDS.intersection(words),
            )
    return ABSTAIN


def _context_vote(kind: str, before: str) -> int:
    """The nearest cue among the last few words decides."""
    for word in reversed(re.findall(r"[^\W_]+", before.lower())[-CONTEXT_WORDS:]):
        if vote := _vote(word in CONTEXT_CUES[kind], word in NON_PII_CUES):
            return vote
    return ABSTAIN
