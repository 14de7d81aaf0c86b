"""Detect PII using regex matching, checksum validation and context-based confidence scoring."""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from jobatlas.llm.batches import map_text_batches

# Context window size (characters on each side of a span) and the score adjustment for a keyword match.
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3

Span = tuple[str, int, int, float]

_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
_compile_pattern = cache(regex.compile)


def _extract_digits(match: str) -> str:
    return _compile_pattern("[^0-9]").sub("", match)


def passes_luhn(digits: str) -> bool:
    doubled = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return (
        sum(map(int, digits[::-2]))
        + sum(doubled[int(digit)] for digit in digits[-2::-2])
    ) % 10 == 0


def _is_card(match: str) -> bool:
    return 12 <= len(digits := _extract_digits(match)) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


def _is_ipv4(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_ipv6(match: str) -> bool:
    try:
        return not ipaddress.IPv6Address(match).is_reserved
    except ValueError:
        return False


def _is_iban(match: str) -> bool:
    """Validate the length and the ISO 7064 mod 97-10 checksum of the account, country code and check digits."""
    compact = match.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_pesel(match: str) -> bool:
    weights = (1, 3, 7, 9, 1, 3, 7, 9, 1, 3, 1)
    has_valid_date = 1 <= int(match[2:4]) % 20 <= 12 and 1 <= int(match[4:6]) <= 31
    return (
        has_valid_date
        and sum(weight * int(digit) for weight, digit in zip(weights, match)) % 10 == 0
    )


def _is_ssn(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class Recognizer:
    """Detector for one PII type, producing leftmost, non-overlapping matches.

    `sign` is a cheap prefilter regex: texts that do not match it are skipped. Matches that fail the
    `confirm` validator are dropped, unless `sheds_groups` is set, in which case trailing space-separated
    groups are trimmed until validation passes. Context keywords in `raised_by` increase `score`, and
    those in `lowered_by` decrease it.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[str], bool] = bool
    raised_by: str = ""
    lowered_by: str = ""
    sign: str = "[0-9]"
    sheds_groups: bool = False
    always_reported: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        for match in _compile_pattern(self.pattern).finditer(text):
            value = match[0]
            while value and not self.confirm(value):
                value = value.rpartition(" ")[0] if self.sheds_groups else ""
            if value:
                start = match.start()
                end = match.start() + len(value)
                yield self.kind, start, end, self._score_in_context(text, start, end)

    def _score_in_context(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
        words = set(_compile_pattern(r"\p{L}+").findall(context.lower()))
        delta = bool(words.intersection(self.raised_by.split())) - bool(
            words.intersection(self.lowered_by.split())
        )
        return round(min(max(self.score + delta * CONTEXT_WEIGHT, 0.0), 1.0), 2)


# A match can only begin at the start of a run of its leading characters or at the end of the previous
# match (\G). Anchoring there does not change the results, and keeps the search linear on very long runs.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        raised_by="email mail mailto contact write",
        sign="@",
        always_reported=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.6,
        _is_ipv4,
        raised_by="ip address host server client",
        lowered_by="version release build section",
        always_reported=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.7,
        _is_card,
        raised_by="card credit debit visa mastercard amex karte carte tarjeta",
        lowered_by="isbn imei order tracking serial",
        always_reported=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.6,
        _is_phone,
        raised_by="phone tel telephone call mobile fax telefon téléphone teléfono",
        always_reported=True,
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        0.7,
        _is_iban,
        raised_by="iban account bank transfer konto compte cuenta",
        sheds_groups=True,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.4,
        _is_ssn,
        raised_by="ssn social security taxpayer",
    ),
    Recognizer("pesel", r"\b[0-9]{11}\b", 0.4, _is_pesel, raised_by="pesel"),
    Recognizer(
        "local_phone",
        r"(?<![\w+(]|[0-9)][ .-]?)\(?[0-9]{2,4}\)?(?:[ .-][0-9]{2,4}){2,4}\b",
        0.3,
        _is_phone,
        raised_by="phone tel telephone call mobile fax telefon téléphone teléfono",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        0.6,
        _is_ipv6,
        raised_by="ip address host server client",
        sign=":",
    ),
    Recognizer(
        "access_key",
        r"\b(?:AKIA[0-9A-Z]{16}|ghp_[0-9A-Za-z]{36})\b",
        0.7,
        raised_by="key token secret credentials",
        sign="AKIA|ghp_",
    ),
    Recognizer(
        "secret",
        r"""(?i)(?:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?\K[\w+/=!@#$%^&*-]{8,}+""",
        0.6,
        lambda match: not match.isalpha(),
        lowered_by="placeholder dummy",
        sign="[=:]",
    ),
)


def find_spans(
    text: str, recognizers: Sequence[Recognizer] = RECOGNIZERS, min_score: float = 0.5
) -> list[Span]:
    """Return the (kind, start, end, score) PII spans in a text, sorted by start and then recognizer order."""
    matched_prefilters = {
        pattern
        for pattern in {r.sign for r in recognizers}
        if _compile_pattern(pattern).search(text)
    }
    spans = [
        span
        for recognizer in recognizers
        if recognizer.sign in matched_prefilters
        for span in recognizer.spans(text)
        if recognizer.always_reported or span[3] >= min_score
    ]
    return sorted(spans, key=lambda span: span[1])


def with_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a `spans` column with the kind, start, exclusive end (in code points) and score of each PII match.

    Spans of different kinds may overlap. Rows are processed independently, without a shuffle, so duplicate
    rows and null ids are preserved. Null or empty texts have no spans, long texts are not truncated,
    and an existing `spans` column is overwritten.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_spans(text, recognizers, min_score) for text in texts.to_pylist()],
            pa.list_(_SPAN_ARROW_TYPE),
        )

    data_type = "array<struct<kind: string, start: long, end: long, score: double>>"
    return docs.withColumn(
        "spans", map_text_batches(docs.sparkSession, detect_batch, data_type)
    )


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each PII span with `<kind>`. Overlapping spans are merged, and null texts become empty strings."""

    def redact_text(text: str) -> str:
        parts, cursor = [], 0
        for kind, start, end, _ in find_spans(text, recognizers, min_score):
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind}>"]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(redact_text, texts.to_pylist()), pa.string())

    return docs.withColumn(
        "text", map_text_batches(docs.sparkSession, redact_batch, "string")
    )
