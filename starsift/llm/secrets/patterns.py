"""Regex-based credential detection."""

import re

import pyarrow as pa
import pyarrow.compute as pc

# (secret kind, start, end), with offsets in code points and an exclusive end.
Span = tuple[str, int, int]

# Secret kind -> (regex, capture group containing the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}


def find_pattern_spans(
    texts: pa.Array, *, whole_matches: bool = False
) -> list[list[Span]]:
    """Find each text's leftmost non-overlapping matches per kind, dropping any that are too short.

    Spans cover only the secret, or the entire regex match if ``whole_matches`` is set.
    """
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, (pattern, group, min_length) in PATTERNS.items():
        span_group = 0 if whole_matches else group
        # Prefilter with Arrow, which rules out most texts much faster than Python's re can.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
            spans[row] += [
                (kind, *m.span(span_group))
                for m in matches
                if len(m[group]) >= min_length
            ]
    return spans
