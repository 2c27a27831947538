"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Detectors run on the raw text, and again after transducers have reversed obfuscations such as
"jo [at] example [dot] com". Additional matches from the second pass are mapped back to offsets in
the source text.
"""

import re
import string
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandloom.llm.batches import apply_text_udf
from demandloom.llm.deobfuscation import (
    PII_PREFILTER_PATTERN,
    NormalisedText,
    Transducer,
    build_default_cascade,
)
from demandloom.llm.documents import (
    original_column,
    text_column,
    unwrap_documents,
    wrap_documents,
)

Detector = Callable[[str], Iterator[tuple[int, int]]]

# No pattern rescans long alphanumeric runs, so matching takes linear time on any input.
_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_ADDRESS_PATTERN = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD_NUMBER_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_NUMBER_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("disguised", pa.bool_()),
    ]
)
_FINDINGS_TYPE = pa.struct([("spans", pa.list_(_SPAN_TYPE)), ("redacted", pa.string())])


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool


def _detect_emails(text: str) -> Iterator[tuple[int, int]]:
    search_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            search_start = domain.end()
        else:
            search_start = domain.start() + 1


def _make_regex_detector(
    pattern: re.Pattern, is_valid: Callable[[str], bool]
) -> Detector:
    return lambda text: (
        match.span() for match in pattern.finditer(text) if is_valid(match[0])
    )


def _is_ip_address(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(found: str) -> bool:
    """Return whether the match has 14 to 19 digits and a valid Luhn checksum."""
    digits = [int(character) for character in reversed(found) if character.isdigit()]
    checksum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone_number(found: str) -> bool:
    return 10 <= sum(map(str.isdigit, found)) <= 15


DETECTORS: dict[str, Detector] = {
    "email": _detect_emails,
    "ip": _make_regex_detector(_IP_ADDRESS_PATTERN, _is_ip_address),
    "card": _make_regex_detector(_CARD_NUMBER_PATTERN, _is_card_number),
    "phone": _make_regex_detector(_PHONE_NUMBER_PATTERN, _is_phone_number),
}


def find_spans(text: str, cascade: Sequence[Transducer]) -> list[Span]:
    """Return all PII spans, sorted by start offset and then by detector order.

    An obfuscated match is skipped if a raw-text match of the same kind already covers it.
    """
    normalised = NormalisedText(text, cascade)
    spans = []
    for kind, detect in DETECTORS.items():
        raw_spans = list(detect(text))
        spans += [Span(kind, start, end, False) for start, end in raw_spans]
        for normalised_span in (
            detect(normalised.text) if normalised.text != text else ()
        ):
            start, end = normalised.source_span(*normalised_span)
            n_preceding = bisect_right(raw_spans, start, key=lambda span: span[0])
            if not n_preceding or raw_spans[n_preceding - 1][1] < end:
                spans.append(Span(kind, start, end, True))
    return sorted(spans, key=lambda span: span.start)


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Return the documents with their PII `spans` and a `redacted` copy of the text.

    Each span has a `kind`, a `start` and an exclusive `end` in code points of the source text, and
    a `disguised` flag for obfuscated matches. Raw-text spans of each kind are the leftmost
    non-overlapping matches; a match that fails validation is dropped rather than shortened. In
    `redacted`, each span or group of overlapping spans is replaced by a tag such as <EMAIL>.

    Rows are processed independently, so duplicate rows and null ids need no special handling. Null
    or empty texts have no spans and are unchanged, and long texts are not truncated. Other columns
    are preserved unless they share a name with an output column. Empty input yields empty output.
    """
    cascade = build_default_cascade()

    def scan_batch(texts: pa.Array) -> pa.Array:
        findings = [([], None)] * len(texts)
        is_candidate = pc.match_substring_regex(
            texts, PII_PREFILTER_PATTERN, ignore_case=True
        )
        for row_index in pc.indices_nonzero(is_candidate).to_pylist():
            text = texts[row_index].as_py()
            if spans := find_spans(text, cascade):
                findings[row_index] = (spans, _redact_spans(text, spans))
        return pa.array(findings, _FINDINGS_TYPE)

    findings_column = apply_text_udf(
        scan_batch, _FINDINGS_TYPE, F.make_valid_utf8(text_column())
    )
    return unwrap_documents(
        wrap_documents(documents, findings_column.alias("found")),
        spans=F.col("found.spans"),
        redacted=F.coalesce("found.redacted", original_column("text")),
    )
