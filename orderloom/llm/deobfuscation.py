"""Transducers that deobfuscate identifiers while tracking each character's source offset.

A transducer scans a text and yields the spans to replace, from left to right. Applying it produces
a `View`: the rewritten text plus an alignment that maps any span back to the source.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cache

Edit = tuple[int, int, str]
Transducer = Callable[[str], Iterator[Edit]]

# Cyrillic, Greek and punctuation homoglyphs that Unicode normalisation does not map to ASCII.
_HOMOGLYPHS = {
    **dict(zip("аеорсухіјѕԁһӏԛԝ", "aeopcyxijsdhlqw", strict=True)),
    **dict(zip("АВЕКМНОРСТХУІЈЅ", "ABEKMHOPCTXYIJS", strict=True)),
    **dict(zip("αικνορυ", "aikvopu", strict=True)),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX", strict=True)),
    **dict.fromkeys("‐‑‒–−", "-"),
    **dict.fromkeys("。｡·", "."),
}

# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT_NAME_PATTERN = "|".join(_DIGITS)

_UNUSUAL_CHAR = r"[^\x00-\x7f\xc0-\xff]"
_DIGIT_WORD = rf"(?<![^\W\d_])(?ai:{_DIGIT_NAME_PATTERN})(?![^\W\d_])"
_REPEATS = {"": 1, "double": 2, "triple": 3}
_SPOKEN_DIGIT = rf"(?:\b((?ai:double|triple))[ -])?({_DIGIT_WORD})"
_SPELLED_NUMBER = re.compile(
    rf"(\b(?ai:plus) )?{_SPOKEN_DIGIT}(?:[ ,-]{{1,2}}{_SPOKEN_DIGIT})*+"
)
# Matches the context of a word (replaced by "#") that is between digits or attached to a number.
_WITHIN_NUMBER = re.compile(
    r"[0-9][ ().-]{0,2}#[ ().-]{0,2}[0-9]|(?:[0-9+]|\w[.-])#|#(?:[0-9]|[.-]\w)"
)

# German, French and Spanish words for "." and "@", and common top-level domains.
_FOREIGN_DOT = "punkt|point|punto"
_FOREIGN_AT = "ät|arobase|arroba"
_TLD = r"(?:com|org|net|edu|gov|mil|int|info|biz|name|app|dev|xyz|[a-z]{2})\b"

_DELIMITED_TEMPLATE = (
    r" {{0,3}}[\[({{<] {{0,3}}(?:{word}|{others}) {{0,3}}[\])}}>] {{0,3}}|_{word}_"
)
_DOT = (
    _DELIMITED_TEMPLATE.format(word="dot", others=rf"\.|{_FOREIGN_DOT}")
    + "| dot |&(?:#46|#x2e|period);"
)
# A bare "at" is a common word, so match it only before what is almost certainly a domain.
_BARE_AT = (
    rf" at (?!(?:the|an?|this|that) )(?=(?:[a-z0-9-]++(?:{_DOT}|\.)){{0,8}}"
    rf"[a-z0-9-]++(?:{_DOT}){_TLD})"
)
_AT = (
    _DELIMITED_TEMPLATE.format(word="at", others=f"@|{_FOREIGN_AT}")
    + f"| (?:@|{_FOREIGN_AT}) |&(?:#64|#x40|commat);|%40|{_BARE_AT}"
)
# "at example.com" and "point in" are usually plain prose; the preceding context disambiguates them.
_AMBIGUOUS_AT_OR_DOT = (
    rf" at (?=(?:[a-z0-9-]++\.){{1,8}}{_TLD})| (?:{_FOREIGN_DOT}) (?={_TLD})"
)
_AT_OR_DOT = re.compile(
    rf"(?<=[a-z0-9])(?:(?P<at>{_AT})|(?P<doubtful>{_AMBIGUOUS_AT_OR_DOT})|{_DOT})(?=[a-z0-9])",
    re.A | re.I,
)

# RE2 prefilter: if a text does not match, none of its views has an "@" or two consecutive digits.
PREFILTER_PATTERN = (
    rf"[0-9@\[({{<]|{_UNUSUAL_CHAR}| AT |(?i)[ _]dot[ _]|_at_|&(commat|period);| ({_FOREIGN_AT}) "
    rf"|({_DIGIT_NAME_PATTERN}|double|triple)[ ,().-]+({_DIGIT_NAME_PATTERN})"
)


class View:
    """The result of applying one transducer to `parent`, or the source text if it has no parent."""

    def __init__(self, text: str, parent: "View | None" = None):
        self.text, self._parent = text, parent
        # One (start, end, parent_start, parent_end) tuple per replacement.
        self._alignment = [(0, 0, 0, 0)]

    def rewrite(self, transducer: Transducer) -> "View":
        view = View("", self)
        parts = []
        read_pos = 0
        write_pos = 0
        for start, end, replacement in transducer(self.text):
            parts += self.text[read_pos:start], replacement
            write_pos += start - read_pos + len(replacement)
            view._alignment.append(
                (write_pos - len(replacement), write_pos, start, end)
            )
            read_pos = end
        view.text = "".join([*parts, self.text[read_pos:]])
        return view

    def to_source(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of this view back to its span in the source text."""
        if self._parent is None:
            return start, end
        return self._parent.to_source(self._origin(start)[0], self._origin(end - 1)[1])

    def _origin(self, position: int) -> tuple[int, int]:
        edit_idx = bisect_right(self._alignment, position, key=lambda edit: edit[0]) - 1
        _, end, source_start, source_end = self._alignment[edit_idx]
        if position < end:
            return source_start, source_end
        return source_end + position - end, source_end + position - end + 1


def fold_homoglyphs(text: str) -> Iterator[Edit]:
    """Fold homoglyphs, full-width forms and Unicode digits to ASCII; drop invisible characters."""
    for match in re.finditer(_UNUSUAL_CHAR, text):
        if (normalised := _normalise_character(match[0])).isascii():
            yield *match.span(), normalised


@cache
def _normalise_character(character: str) -> str:
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    return _HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)


def restore_at_and_dot(text: str) -> Iterator[Edit]:
    """Replace `[at]`, `(dot)`, `_at_`, ` dot ` and similar between alphanumerics with "@" or ".".

    An ambiguous match is replaced only if a single word separates it from the previous obfuscated
    symbol, or if it is an uppercase "AT" surrounded by lowercase text.
    """
    prev_edit_end = None
    for match in _AT_OR_DOT.finditer(text):
        start, end = match.span()
        is_chained = prev_edit_end is not None and text[prev_edit_end:start].isalnum()
        is_emphasised_at = (
            match[0] == " AT " and (text[start - 1] + text[end]).islower()
        )
        prev_edit_end = None
        if is_chained or is_emphasised_at or not match["doubtful"]:
            prev_edit_end = end
            yield start, end, "@" if match["at"] or match[0].lower() == " at " else "."


def restore_digits(text: str) -> Iterator[Edit]:
    """Convert runs of spelled-out digits to numerals, and single digit words only within a number."""
    for match in _SPELLED_NUMBER.finditer(text):
        start, end = match.span()
        digit_words = re.findall(_SPOKEN_DIGIT, match[0])
        digits = "".join(
            _DIGITS[word.lower()] * _REPEATS[repeat.lower()]
            for repeat, word in digit_words
        )
        context = f"{text[max(0, start - 3) : start]}#{text[end : end + 3]}"
        if len(digits) > 1 or match[1] or _WITHIN_NUMBER.search(context):
            yield start, end, "+" * bool(match[1]) + digits


def iter_deobfuscated_views(text: str) -> Iterator[View]:
    """Yield the source view, then the view after each transducer that changes the text."""
    view = View(text)
    yield view
    for transducer in (fold_homoglyphs, restore_at_and_dot, restore_digits):
        rewritten = view.rewrite(transducer)
        if rewritten.text != view.text:
            yield (view := rewritten)
