"""Transducers that reverse common PII obfuscations and track offsets into the original text."""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from typing import NamedTuple

DIGIT_WORDS = [
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
]

# German, French and Spanish digit words. Several are also common words, so only runs are matched.
FOREIGN_DIGIT_WORDS = (
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
MIN_FOREIGN_RUN = 4

# Cyrillic and Greek letters and some punctuation, mapped to their ASCII lookalikes.
HOMOGLYPHS = {
    "асԁеһіјорԛѕԝху": "acdehijopqswxy",
    "АВСЕНІЈКМОРЅТХУ": "ABCEHIJKMOPSTXY",
    "αικορυν": "aikopuv",
    "ΑΒΕΗΙΚΜΝΟΡΤΧΥΖ": "ABEHIKMNOPTXYZ",
    "。｡−": "..-",
}

# TLDs used to distinguish an email domain from a sentence boundary.
TOP_LEVEL_DOMAINS = (
    "com org net edu gov info biz io co uk us ca au de fr es it nl ch eu".split()
)

_DIGIT_WORD_PATTERN = f"(?:{'|'.join(DIGIT_WORDS)})"
# Any character except ASCII and accented Latin letters, which need no normalization.
_UNUSUAL_CHAR_PATTERN = "[^\\x00-\\x7fÀ-ɏ]"
_LAST_FOLDED_CODE_POINT = 0x1FBFF
_OPEN, _CLOSE = r"[\[({<] ?", r" ?[\])}>]"
_DOMAIN_LABEL_PATTERN = "[a-z0-9-]{1,63}"
_TLD_PATTERN = rf"(?:{'|'.join(TOP_LEVEL_DOMAINS)})\b"
_FOREIGN_DOTS = "punkt|point|punto"
_FOREIGN_ATS = "ät|arobase|arroba"
_DOT_PATTERN = (
    rf"(?: {{0,2}}{_OPEN}(?:dot|{_FOREIGN_DOTS}|\.){_CLOSE} {{0,2}}| dot |_dot_)"
)
_AT_PATTERN = rf"(?: {{0,2}}{_OPEN}(?:at|{_FOREIGN_ATS}|@){_CLOSE} {{0,2}}|_at_|%40)"
_HTML_ENTITY_PATTERN = "&(?:#[0-9]{2,3}|#x[0-9a-f]{2}|commat|period|plus);"

_FOREIGN_DIGITS = {
    word: str(value)
    for words in FOREIGN_DIGIT_WORDS
    for value, word in enumerate(words.split())
}
_FOREIGN_SYMBOLS = _FOREIGN_DIGITS | dict.fromkeys(_FOREIGN_DOTS.split("|"), ".")
_FOREIGN_DIGIT_PATTERN = rf"\b(?:{'|'.join(_FOREIGN_DIGITS)})\b"
_FOREIGN_SEPARATOR_PATTERN = rf"(?: (?:{_FOREIGN_DOTS}) |[ ,-]{{1,2}})"
_FOREIGN_NUMBER_PATTERN = rf"{_FOREIGN_DIGIT_PATTERN}(?:{_FOREIGN_SEPARATOR_PATTERN}{_FOREIGN_DIGIT_PATTERN}){{{MIN_FOREIGN_RUN - 1},}}"

# A number in which some digits are replaced by lookalike letters.
_LOOKALIKE_NUMBER_PATTERN = (
    r"\b(?=[OoIl]{0,18}[0-9])(?=[0-9]{0,18}[OoIl])[0-9OoIl]{2,19}\b"
)
_LETTER_TO_DIGIT = str.maketrans("OoIl", "0011")
_SPACED_EMAIL_PATTERN = r"(?<!\S)(?:[\w.+-] ){1,64}@(?: [\w.-](?!\w)){4,255}"

# Text with no case-insensitive match contains no digit or @, whether plain or obfuscated.
PII_PREFILTER_PATTERN = "|".join(
    [
        "[0-9@]",
        _UNUSUAL_CHAR_PATTERN,
        rf"\b{_DIGIT_WORD_PATTERN}\b",
        _AT_PATTERN,
        _DOT_PATTERN,
        _HTML_ENTITY_PATTERN,
        _FOREIGN_NUMBER_PATTERN,
        _FOREIGN_ATS,
    ]
)


class Edit(NamedTuple):
    """The output span of a replacement and the input span it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """Replaces each match of `pattern` with `output(match)`, leaving other text unchanged."""

    pattern: re.Pattern
    output: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        edits: list[Edit] = []

        def replace(match: re.Match) -> str:
            replacement = self.output(match)
            if not len(replacement) == len(match[0]) == 1:
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace, text), edits


class NormalisedText:
    """Text normalized by a cascade of transducers, with spans that map back to the source."""

    def __init__(self, source: str, cascade: Sequence[Transducer]):
        self.text = source
        self._layers = []
        for transducer in cascade:
            self.text, edits = transducer.apply(self.text)
            self._layers.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        for edits in reversed(self._layers):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def _get_source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the input span that produced the output character at `position`."""
    n_preceding_edits = bisect_right(edits, position, key=lambda edit: edit.start)
    if n_preceding_edits:
        edit = edits[n_preceding_edits - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1


def build_homoglyph_table() -> dict[str, str]:
    """Map homoglyphs, digits, dashes and compatibility forms to ASCII; drop format characters."""
    table = {}
    for character in map(chr, range(0x80, _LAST_FOLDED_CODE_POINT + 1)):
        category = unicodedata.category(character)
        if category == "Cf":
            table[character] = ""
        elif category == "Pd":
            table[character] = "-"
        elif category == "Nd":
            table[character] = str(unicodedata.decimal(character))
        elif (normalized := unicodedata.normalize("NFKC", character)).isascii():
            table[character] = normalized
    for homoglyphs, normalized in HOMOGLYPHS.items():
        table.update(zip(homoglyphs, normalized, strict=True))
    return table


def _decode_foreign_number(run: re.Match) -> str:
    return "".join(
        _FOREIGN_SYMBOLS[word] for word in re.split("[ ,-]+", run[0].lower())
    )


def build_default_cascade() -> list[Transducer]:
    """Build the default deobfuscation transducers, in the order they are applied.

    HTML entities and homoglyphs come first because they can mask other obfuscations, followed by
    digits, "at" and "dot".
    """
    homoglyph_table = build_homoglyph_table()

    def compile_pattern(pattern: str) -> re.Pattern:
        return re.compile(pattern, re.IGNORECASE | re.ASCII)

    # A bare "at" is common in English, so match it only before a domain that is also obfuscated.
    dot = rf"(?:{_DOT_PATTERN}| (?:{_FOREIGN_DOTS}) (?={_TLD_PATTERN}))"
    domain = rf"(?:{_DOMAIN_LABEL_PATTERN}(?:\.|{dot})){{1,4}}{_TLD_PATTERN}"
    obfuscated_domain = (
        rf"(?:{_DOMAIN_LABEL_PATTERN}\.){{0,3}}{_DOMAIN_LABEL_PATTERN}{_DOT_PATTERN}"
    )
    bare_at = rf"(?: (?:@|{_FOREIGN_ATS}) | at (?={obfuscated_domain}))(?={domain})"
    return [
        Transducer(
            compile_pattern(_HTML_ENTITY_PATTERN),
            lambda match: html.unescape(match[0].lower()),
        ),
        Transducer(
            re.compile(_UNUSUAL_CHAR_PATTERN),
            lambda match: homoglyph_table.get(match[0], match[0]),
        ),
        Transducer(
            re.compile(_LOOKALIKE_NUMBER_PATTERN),
            lambda match: match[0].translate(_LETTER_TO_DIGIT),
        ),
        Transducer(
            compile_pattern(_SPACED_EMAIL_PATTERN),
            lambda match: match[0].replace(" ", ""),
        ),
        Transducer(compile_pattern(_FOREIGN_NUMBER_PATTERN), _decode_foreign_number),
        Transducer(
            compile_pattern(
                rf"\b({_DIGIT_WORD_PATTERN})\b(?:[ ,-]{{1,2}}(?={_DIGIT_WORD_PATTERN}\b))?"
            ),
            lambda match: str(DIGIT_WORDS.index(match[1].lower())),
        ),
        Transducer(compile_pattern(r"\b(?:plus|más) ?(?=[0-9])"), lambda _: "+"),
        Transducer(compile_pattern(f"{_AT_PATTERN}|{bare_at}"), lambda _: "@"),
        Transducer(compile_pattern(dot), lambda _: "."),
    ]
