"""Detect and redact credentials, using regexes for known formats and character entropy for unknown ones."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtide.llm.batches import as_numpy, map_texts

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

# Minimum string length for the entropy check, shared by all character classes.
MIN_RANDOM_LENGTH = 20


class Span(NamedTuple):
    """A detected secret, with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. Reports leftmost non-overlapping matches whose `group` is at least `min_length` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    def spans(self, text: str) -> Iterator[Span]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group]) >= self.min_length:
                yield Span(self.kind, *match.span())


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window from left to right.

    Entropy is log2(window) - sum(n * log2(n)) / window over the character counts n, so each step updates two terms.
    """
    terms = [0.0, *(count * math.log2(count) for count in range(1, window + 1))]
    counts, total = Counter(), 0.0
    for position, incoming in enumerate(text):
        if position >= window:
            outgoing = text[position - window]
            counts[outgoing] -= 1
            total += terms[counts[outgoing]] - terms[counts[outgoing] + 1]
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        if position >= window - 1:
            yield math.log2(window) - total / window


def merge_overlapping_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping spans, keeping the first span's kind. The input must be sorted by start offset."""
    merged = []
    for span in spans:
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(merged[-1].end, span.end))
        else:
            merged.append(span)
    return merged


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and its entropy threshold. A run of its characters is flagged if any `window` reaches `min_bits`.

    A shorter run of at least `min_length` is tested whole, with the threshold scaled by log2(length) / log2(window).
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    min_length: int = MIN_RANDOM_LENGTH

    def random_runs(self, candidate: str) -> Iterator[re.Match]:
        for run in re.finditer(
            f"[{self.alphabet}]{{{min(self.min_length, self.window)},}}", candidate
        ):
            window, min_bits = self.window, self.min_bits
            if len(run[0]) < window:
                window, min_bits = len(run[0]), min_bits * math.log(len(run[0]), window)
            if any(entropy >= min_bits for entropy in window_entropies(run[0], window)):
                yield run


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
)

# Each threshold is slightly below the entropy reached by nearly all random strings of the window length.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", window=24, min_bits=3.0),
    CharacterClass("entropy_upper", "0-9A-Z", window=20, min_bits=3.5),
    CharacterClass("entropy_lower", "0-9a-z", window=24, min_bits=3.7),
    CharacterClass("entropy_base64", "0-9A-Za-z+/_-", window=24, min_bits=3.95),
)

# Known false positives of the entropy check. A pattern must match an entire candidate or run.
ALLOWLIST_PATTERNS = (
    # Words, numbers, and identifiers or paths composed of them
    r"(?:[A-Z]?[a-z]{3,}+|[A-Z]{3,}+|(?<![A-Za-z0-9])[A-Za-z]{1,2}(?![A-Za-z])|[0-9]++(?![A-Za-z])|[+/_=-])++",
    # UUIDs
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    # Subresource Integrity (SRI) hashes
    r"sha(?:256|384|512)-.*",
    # Placeholders and sequential characters
    r"(?i).*(?:example|placeholder|changeme|abcdefgh|01234567).*",
)


@dataclass(frozen=True)
class SecretScanner:
    """A configurable secret scanner. The allowlist suppresses entropy findings; known formats are always reported.

    Arrow prefilters texts using the format and `candidate` patterns, so those patterns must also be valid in RE2.
    """

    formats: tuple[SecretPattern, ...] = SECRET_PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allowed: tuple[str, ...] = ALLOWLIST_PATTERNS
    candidate: str = f"[0-9A-Za-z+/_=-]{{{MIN_RANDOM_LENGTH},}}"

    def _is_allowed(self, text: str) -> bool:
        return any(re.fullmatch(pattern, text) for pattern in self.allowed)

    def _random_spans(self, text: str) -> Iterator[Span]:
        for candidate in re.finditer(self.candidate, text):
            if not self._is_allowed(candidate[0]):
                spans = [
                    Span(
                        char_class.kind,
                        candidate.start() + run.start(),
                        candidate.start() + run.end(),
                    )
                    for char_class in self.classes
                    for run in char_class.random_runs(candidate[0])
                    if not self._is_allowed(run[0])
                ]
                yield from merge_overlapping_spans(
                    sorted(spans, key=lambda span: (span.start, -span.end))
                )

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's findings sorted by start offset. Ties follow format order, with entropy findings last."""
        detectors = [
            *((fmt.pattern, fmt.spans) for fmt in self.formats),
            (self.candidate, self._random_spans),
        ]
        findings = [[] for _ in range(len(texts))]
        for pattern, detect in detectors:
            for row_index in as_numpy(
                pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
            ):
                findings[row_index].extend(detect(texts[row_index].as_py()))
        return [
            list(self._without_echoes(sorted(spans, key=lambda span: span.start)))
            for spans in findings
        ]

    def _without_echoes(self, spans: list[Span]) -> Iterator[Span]:
        """Drop entropy findings that are fully contained in a known-format match."""
        known_kinds = {fmt.kind for fmt in self.formats}
        max_end = 0
        for span in spans:
            if span.kind in known_kinds or span.end > max_end:
                max_end = max(max_end, span.end)
                yield span


def find_secrets(
    documents: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Add a `secrets` column: an array of (`kind`, `start`, `end`) structs sorted by start offset.

    Offsets are zero-based code points, end exclusive. Each row is scanned independently and in full, in linear time and
    without a shuffle. Duplicate rows are preserved, and null or empty texts have no findings. Other columns pass
    through, but an existing `secrets` column is overwritten.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(scanner.scan(texts), _SPANS_ARROW_TYPE)

    return documents.withColumn("secrets", map_texts("text", scan_batch, _SPANS_TYPE))


def redact_secrets(
    documents: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    marker: str = "[SECRET]",
) -> DataFrame:
    """Replace each span that `find_secrets` detects in `text` with `marker`, merging overlapping spans first.

    If present, `n_chars` is updated to the redacted length. All rows and other columns are preserved, and rows with
    null text or no findings are unchanged.
    """

    def redact(text: str, spans: list[Span]) -> str:
        bounds = [
            0,
            *(
                pos
                for span in merge_overlapping_spans(spans)
                for pos in (span.start, span.end)
            ),
            len(text),
        ]
        return marker.join(
            text[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )

    def redact_batch(texts: pa.Array) -> pa.Array:
        scanned = zip(texts, scanner.scan(texts), strict=True)
        return pa.array(
            [redact(text.as_py(), spans) if spans else None for text, spans in scanned],
            pa.string(),
        )

    redacted = map_texts("text", redact_batch, "string")
    updates = {"text": redacted, "n_chars": F.length(redacted)}
    return documents.withColumns(
        {
            name: F.coalesce(updates[name], name)
            for name in updates.keys() & documents.columns
        }
    )
