"""Find candidate credentials in text and extract the features used to classify them."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

CONTEXT_CHARS = 60

# Keywords that indicate a credential, a benign random-looking string, or a placeholder.
SECRET_KEYWORDS = (
    "token secret password passphrase passwd pwd key auth bearer credential".split()
)
BENIGN_KEYWORDS = "sha md5 hash digest checksum commit uuid etag public".split()
PLACEHOLDER_KEYWORDS = "example sample dummy fake your changeme todo xxxx".split()

# Path fragments that identify config files, and files that contain examples or hashes.
CONFIG_PATH_RE = re.compile(r"\.env|config|settings|secret|credential|deploy|\.pem")
BENIGN_PATH_RE = re.compile(r"test|example|sample|fixture|docs?/|readme|lock|\.sum")

# Common words in source code identifiers and placeholders.
DICTIONARY_WORDS = """
    access account add admin and api app application auth base bucket build cache change check
    class client code config connection content context create credential current data database
    default delete dev document dummy email enter env environment error event example factory
    fake false field file for form from get handler hash header here host index input insert item
    key length list load local login main manager message model name new none not null number
    object option param pass password path placeholder private project provider public put read
    record refresh replace request required reset response result sample secret server service
    session set setting some store string system table test text the this time token true type
    undefined update url user value variable version view with word write your
""".split()

# Common words in messages and labels about credentials.
MESSAGE_WORDS = """
    a again an are at be been by can cannot characters confirm could denied do does enter expired
    failed for forgot has have if in incorrect invalid is it least match missing must no not of on
    or please provide required should that the this to try unknown use valid was with wrong you your
""".split()

_DICTIONARY_RE = re.compile("|".join(sorted(DICTIONARY_WORDS, key=len, reverse=True)))
_PEM_LABEL_PATTERN = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?"
_PRIVATE_KEY_PATTERN = (
    rf"(-----BEGIN {_PEM_LABEL_PATTERN}-----(?:[^-]|-(?!----))*+-----END [A-Z ]+-----)"
)
# A secret keyword must end a word in an identifier: "apiKeyId" matches, not "keyboard" or "AUTHOR".
_WORD_END_PATTERN = r"(?![a-z])(?!(?<=[A-Z])[A-Z])"
_SECRET_KEYWORD_RE = re.compile(
    rf"(?i:(?:{'|'.join(SECRET_KEYWORDS)})(?:s|ori[sz]ation)?){_WORD_END_PATTERN}"
)
_SECRET_NAME_PATTERN = rf"{_SECRET_KEYWORD_RE.pattern}\w{{0,24}}+"
_ASSIGNMENT_PATTERN = r"""["']?\]?[ \t]*+(?::=|=>|[:=])[ \t]*+"""
# A quoted value ends at its closing quote. An unquoted value ends before a separator, the next URL
# parameter or an unmatched trailing parenthesis. URLs are not values, but are still scanned.
_QUOTED_VALUE_PATTERN = "|".join(
    rf"(?<={q})(?:\\.|[^\n{q}])++(?={q})|(?<={q})[^\n{q}]++(?={q})" for q in "\"'`"
)
_QUOTED_WORD_PATTERN = r"""(?<=")[^\s"]++(?=")|(?<=')[^\s']++(?=')"""
_UNQUOTED_VALUE_PATTERN = (
    r"""(?:[^\s"'`,;&()]|&(?!\w++=)|\([\w.]*+\)?|\)(?=[^\s"'`,;:.)]))++"""
)
# Only the first word of a quoted phrase is consumed, so the rest of it is scanned as well.
_VALUE_PATTERN = rf"""["'`]?(?![\w+]{{1,24}}://)(?=({_QUOTED_VALUE_PATTERN}|{_UNQUOTED_VALUE_PATTERN}))({_QUOTED_WORD_PATTERN}|{_UNQUOTED_VALUE_PATTERN})?"""
_ELEMENT_CONTENT_PATTERN = r"[ \t]*+([^\s<]++(?:[ \t]++[^\s<]++)*+)[ \t]*+"
_URL_USER_PATTERN = r"://[^\s:/@]*+:"
_URL_USER_SUFFIX_RE = re.compile(rf"{_URL_USER_PATTERN}\Z")
_PASSWORD_SUFFIX_RE = re.compile(r"(?i)(?:password|passphrase|passwd|pwd|secret)\W*+\Z")
_LONG_TOKEN_PATTERN = r"(?a)(?<![\w+/-])([\w+/-]{20,}+(?:\.[\w-]{16,}+)*+={0,2})"


class Rule(NamedTuple):
    """A regex whose groups capture candidates. Runs only on texts containing one of ``hints``."""

    name: str
    hints: tuple[str, ...]
    regex: re.Pattern


RULES = (
    Rule("private_key", ("PRIVATE KEY",), re.compile(_PRIVATE_KEY_PATTERN)),
    Rule(
        "url_password", ("://",), re.compile(rf"{_URL_USER_PATTERN}([^\s@/]{{4,}}+)@")
    ),
    Rule(
        "assignment",
        ("=", ":"),
        re.compile(_SECRET_NAME_PATTERN + _ASSIGNMENT_PATTERN + _VALUE_PATTERN),
    ),
    Rule(
        "option",
        ("--",),
        re.compile(
            rf"--[a-z-]{{0,24}}{_SECRET_NAME_PATTERN}[ \t]++(?!-){_VALUE_PATTERN}"
        ),
    ),
    Rule(
        "element",
        ("</",),
        re.compile(
            rf"<[\w:.-]{{0,24}}{_SECRET_NAME_PATTERN}>{_ELEMENT_CONTENT_PATTERN}</"
        ),
    ),
    Rule("long_token", ("",), re.compile(_LONG_TOKEN_PATTERN)),
)
# Documented prefixes of cloud, code hosting, chat, payment and web tokens, and of key files.
_KNOWN_PREFIX_RE = re.compile(
    r"AKIA|ASIA|AIza|gh[pousr]_|glpat-|xox[abp]-|[sr]k_live_|eyJ|-----BEGIN"
)
# Matches the start of a file path, date or version number.
_BENIGN_FORMAT_RE = re.compile(
    r"[~.]{0,2}(?:/[a-z0-9_.-]{2,}+){2}|\d{4}-\d\d-\d\d|[v^~]?\d++\.\d++\.\d"
)

FEATURES = (
    "log_length",
    "entropy",
    "digit_share",
    "symbol_share",
    "rarer_case_share",
    "class_changes",
    "sequential_steps",
    "vowel_alternation",
    "dictionary_coverage",
    "known_prefix",
    "known_shape",
    "is_reference",
    "is_placeholder",
    "settings_path",
    "harmless_path",
    "secret_word_before",
    "harmless_word_before",
    "assigned",
    "follows_url_user",
    "secret_word_after",
    "words",
    "message_word_share",
    "follows_password",
)


class Candidate(NamedTuple):
    """The span of a candidate credential. Offsets are in code points, end exclusive."""

    start: int
    end: int
    rule: str


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield candidates in text order, resolving overlaps by earliest start, then longest match.

    A phrase is followed by its nested candidates, since a benign phrase may contain a credential.
    """
    candidates = [
        Candidate(start, end, rule.name)
        for rule in RULES
        if any(hint in text for hint in rule.hints)
        for match in rule.regex.finditer(text)
        for start, end in map(match.span, range(1, rule.regex.groups + 1))
        if start < end
    ]
    min_start = 0
    for candidate in sorted(
        candidates, key=lambda candidate: (candidate.start, -candidate.end)
    ):
        if candidate.start >= min_start:
            start, end, rule = candidate
            is_phrase = rule != "private_key" and any(map(str.isspace, text[start:end]))
            min_start = start if is_phrase else end
            yield candidate


def features(value: str, before: str, after: str, path: str) -> list[float]:
    """Compute the `FEATURES` of a non-empty ``value``, given its surrounding text and file path."""
    lowercase = value.lower()
    num_bigrams = max(1, len(value) - 1)
    char_classes = [_character_class(char) for char in value]
    vowel_flags = [char in "aeiou" if char.isalpha() else None for char in lowercase]
    line_prefix = before[-CONTEXT_CHARS:].rpartition("\n")[2]
    words_before = " ".join(line_prefix.split()[-4:])
    words_after = " ".join(after[:CONTEXT_CHARS].partition("\n")[0].split()[:4])
    char_frequencies = [count / len(value) for count in Counter(value).values()]
    words = [word.strip(".,:!?") for word in lowercase.split()]
    feature_values = (
        math.log2(len(value)),
        -sum(frequency * math.log2(frequency) for frequency in char_frequencies),
        char_classes.count("digit") / len(value),
        char_classes.count("symbol") / len(value),
        min(char_classes.count("upper"), char_classes.count("lower")) / len(value),
        sum(a != b for a, b in pairwise(char_classes)) / num_bigrams,
        sum(ord(b) - ord(a) in (0, 1) for a, b in pairwise(value)) / num_bigrams,
        sum({a, b} == {True, False} for a, b in pairwise(vowel_flags)) / num_bigrams,
        sum(map(len, _DICTIONARY_RE.findall(lowercase))) / len(value),
        bool(_KNOWN_PREFIX_RE.match(value)),
        bool(_BENIGN_FORMAT_RE.match(lowercase)),
        value.startswith(("${", "{{", "<", "%("))
        or value.endswith((")", "(", "[", "]")),
        _contains_any(lowercase, PLACEHOLDER_KEYWORDS),
        bool(CONFIG_PATH_RE.search(path.lower())),
        bool(BENIGN_PATH_RE.search(path.lower())),
        bool(_SECRET_KEYWORD_RE.search(words_before)),
        _contains_any(words_before.lower(), BENIGN_KEYWORDS),
        line_prefix.rstrip(" \t\"'`>").endswith(("=", ":")),
        bool(_URL_USER_SUFFIX_RE.search(line_prefix)),
        bool(_SECRET_KEYWORD_RE.search(words_after)),
        len(words),
        sum(word in MESSAGE_WORDS for word in words) / max(1, len(words)),
        bool(_PASSWORD_SUFFIX_RE.search(line_prefix)),
    )
    return [float(feature) for feature in feature_values]


def _contains_any(text: str, words: list[str]) -> bool:
    return any(word in text for word in words)


def _character_class(char: str) -> str:
    if char.isalpha():
        return "upper" if char.isupper() else "lower"
    return "digit" if char.isdigit() else "symbol"
