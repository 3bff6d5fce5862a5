"""Format and context features for candidate PII spans.

Feature extraction is vectorised because a table of numbers can have more candidates than characters.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from civicmart.llm.arrays import (
    as_numpy,
    flatten_bytes,
    sizes_to_offsets,
    offsets_to_segment_ids,
)
from civicmart.llm.pii_spans import CUES, KINDS, Span

_CONTEXT_CHARS = 32
_WORD_START = r"(?i)(?:^|[^\w\x{c0}-\x{1fff}])"
_OCTET = r"^0*(?:1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])$"
_YEAR = r"^(?:19|20)[0-9]{2}$"
_PUNCTUATION = ("(", " ", "-", ".", "/", ":", "::", "@")


def span_features(texts: Sequence[str], spans: Sequence[Span]) -> np.ndarray:
    """Return one feature row per span, where ``spans[i]`` refers to ``texts[i]``.

    At least one span is required.
    """
    span_texts, before, after = [], [], []
    for text, (_, start, end) in zip(texts, spans, strict=True):
        span_texts.append(text[start:end])
        before.append(text[max(0, start - _CONTEXT_CHARS) : start])
        after.append(text[end : end + _CONTEXT_CHARS])
    span_texts, before, after = map(pa.array, (span_texts, before, after))
    kinds = np.array([span.kind for span in spans])
    kind_masks = [kinds == kind for kind in KINDS]
    columns = [
        *kind_masks,
        *_digit_features(span_texts),
        *_punctuation_features(span_texts),
        *_context_features(before, after, kind_masks),
    ]
    return np.array(columns, float).T


def _digit_features(span_texts: pa.Array) -> list[np.ndarray]:
    """Compute digit group counts and sizes, the leading digit, and Luhn, IPv4 and year features.

    A span without digits is treated as having one empty group.
    """
    normalised = pc.ascii_trim(
        pc.replace_substring_regex(span_texts, "[^0-9]+", " "), " "
    )
    group_lists = pc.split_pattern(normalised, " ")
    groups = group_lists.flatten()
    offsets = group_lists.offsets.to_numpy()
    first, last = offsets[:-1], offsets[1:] - 1
    data, group_bounds = flatten_bytes(groups)
    digits = data - ord("0")
    sizes = np.diff(group_bounds)
    bounds = group_bounds[offsets]

    def count_matching_groups(pattern: str) -> np.ndarray:
        return np.add.reduceat(_matches(groups, pattern), first, dtype=int)

    return [
        np.diff(bounds),
        np.diff(offsets),
        sizes[first],
        sizes[np.maximum(last - 1, first)],
        sizes[last],
        np.minimum.reduceat(sizes, first),
        np.maximum.reduceat(sizes, first),
        np.where(sizes[first] > 0, np.append(digits, 0)[bounds[:-1]], -1),
        _luhn_mask(digits, bounds),
        (np.diff(offsets) == 4) & (count_matching_groups(_OCTET) == 4),
        count_matching_groups(_YEAR),
    ]


def _luhn_mask(digits: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    span_ids = offsets_to_segment_ids(bounds)
    is_doubled = (bounds[1:][span_ids] - np.arange(len(digits))) % 2 == 0
    terms = np.where(is_doubled, digits * 2 % 10 + digits // 5, digits)
    return np.bincount(span_ids, terms, len(bounds) - 1) % 10 == 0


def _punctuation_features(span_texts: pa.Array) -> list[np.ndarray]:
    """Compute punctuation features and the number of trailing lowercase letters."""
    counts = {
        punct: as_numpy(pc.count_substring(span_texts, punct))
        for punct in (*_PUNCTUATION, ")")
    }
    trimmed = pc.ascii_rtrim(span_texts, "abcdefghijklmnopqrstuvwxyz")
    return [
        as_numpy(pc.starts_with(span_texts, "+")),
        counts["("] - counts[")"],
        *map(counts.get, _PUNCTUATION),
        sum(counts[punct] > 0 for punct in " -./"),
        as_numpy(pc.subtract(pc.binary_length(span_texts), pc.binary_length(trimmed))),
    ]


def _context_features(
    before: pa.Array, after: pa.Array, kind_masks: list[np.ndarray]
) -> list[np.ndarray]:
    """Compute flags for preceding cue words, plus adjacency and digit counts on each side."""
    has_cue = {
        kind: _matches(before, f"{_WORD_START}(?:{'|'.join(words)})")
        for kind, words in CUES.items()
    }
    return [
        np.select(kind_masks, [has_cue[kind] for kind in KINDS], False),
        has_cue["other"],
        _adjacency_level(before, pc.utf8_slice_codeunits(before, -1), r"[0-9][()]?{}$"),
        _adjacency_level(
            after, pc.utf8_slice_codeunits(after, 0, 1), r"^\)?{}\(?[0-9]"
        ),
        _count_digits(before),
        _count_digits(after),
    ]


def _adjacency_level(
    context: pa.Array, adjacent_char: pa.Array, pattern_template: str
) -> np.ndarray:
    """Encode how closely the context adjoins each span.

    The level is 3 for a directly adjacent alphanumeric character, 1 for a number separated by a
    space, 2 for a number separated by punctuation, and 0 otherwise.
    """
    number_masks = (
        _matches(context, pattern_template.format(sep)) for sep in (" ", "[.,:/-]?")
    )
    return np.select(
        [as_numpy(pc.utf8_is_alnum(adjacent_char)), *number_masks], [3, 1, 2]
    )


def _count_digits(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    return np.diff(sizes_to_offsets(data - np.uint8(ord("0")) < 10)[offsets])


def _matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return as_numpy(pc.match_substring_regex(texts, pattern))
