"""Detect credentials in text using regex patterns and sliding-window Shannon entropy.

The scan is a single projection of built-in expressions, so it needs no Python workers and no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.llm.corpus import select_texts
from muster.llm.expressions import let, prefix_sums, safe_sequence


@dataclass(frozen=True)
class PatternRule:
    """Rule that flags a match of ``pattern`` if its capture ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """Rule that flags a run of ``alphabet`` characters if any ``window`` reaches ``min_bits`` of entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        """Regex matching maximal runs of the alphabet that are at least one window long."""
        codes = set(map(ord, self.alphabet))
        range_starts = sorted(code for code in codes if code - 1 not in codes)
        range_ends = sorted(code for code in codes if code + 1 not in codes)
        char_set = (
            "["
            + "".join(
                rf"\x{{{start:x}}}-\x{{{end:x}}}"
                for start, end in zip(range_starts, range_ends)
            )
            + "]"
        )
        return f"(?<!{char_set}){char_set}{{{self.window},}}"


PATTERN_RULES = (
    PatternRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    PatternRule("access", "AKIA[A-Z0-9]{14,}"),
    PatternRule("hex", "[0-9a-f]{16,}"),
)

_DIGITS = "0123456789"
_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# 95% of random strings that are exactly one window long reach their class's threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", _DIGITS + "abcdefABCDEF", window=20, min_bits=3.0),
    CharacterClass("entropy_base36", _DIGITS + _UPPERCASE, window=20, min_bits=3.5),
    CharacterClass(
        "entropy_base64",
        _DIGITS + _UPPERCASE + _UPPERCASE.lower() + "+/_-",
        window=24,
        min_bits=4.0,
    ),
)

# High-entropy false positives: UUIDs, words and identifiers made of words, alphabet
# sequences, and documentation placeholders.
ALLOW_LIST = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z0-9])|[0-9]{1,4}+(?![A-Za-z0-9])|[/_-][a-z]?+(?![a-z])|[/_-])++$",
    r"(?i)abcdefghij|0123456789|qwertyuiop",
    r"(?i)example|placeholder|changeme|x{8}",
)

_SPANS_SCHEMA = "array<struct<start: int, priority: int, end: int, kind: string>>"


def max_window_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all windows of a run of the class's characters.

    Given character counts ``c``, a window's entropy is ``log2(w) - sum(c * log2(c)) / w``. Sliding the window
    changes two counts, so each step updates two terms of that sum instead of recounting the window.
    """
    window = char_class.window
    terms = [count * math.log2(count) if count else 0.0 for count in range(window + 1)]
    term_deltas = F.lit([next_term - term for term, next_term in zip(terms, terms[1:])])
    initial_state = F.struct(
        F.array_repeat(F.lit(0), len(char_class.alphabet)).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(terms[-1]).alias("least"),
    )

    def scan_windows(symbols: Column) -> Column:
        def slide_window(state: Column, index: Column) -> Column:
            incoming = symbols[index]
            outgoing = F.coalesce(F.get(symbols, index - window), F.lit(-1))
            decrement = F.when(
                outgoing >= 0, term_deltas[state.counts[outgoing] - 1]
            ).otherwise(0.0)
            total = (
                state.total
                - decrement
                + term_deltas[
                    state.counts[incoming] - (incoming == outgoing).cast("int")
                ]
            )
            counts = F.transform(
                state.counts,
                lambda count, symbol: count
                + (symbol == incoming).cast("int")
                - (symbol == outgoing).cast("int"),
            )
            min_total = F.when(
                index >= window - 1, F.least(state.least, total)
            ).otherwise(state.least)
            return F.struct(
                counts.alias("counts"), total.alias("total"), min_total.alias("least")
            )

        return (
            math.log2(window)
            - F.aggregate(
                safe_sequence(0, F.size(symbols) - 1), initial_state, slide_window
            ).least
            / window
        )

    return let(
        F.transform(
            F.split(candidate, ""),
            lambda char: F.position(char, F.lit(char_class.alphabet)) - 1,
        ),
        scan_windows,
    )


def _find_match_spans(
    text: Column,
    kind: str,
    priority: int,
    pattern: str,
    is_secret: Callable[[Column], Column],
) -> Column:
    """Return the spans of the leftmost non-overlapping matches that satisfy ``is_secret``."""

    def compute_spans(matches: Column) -> Column:
        # Gaps and matches alternate, so the cumulative sum of their lengths gives the end offsets.
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_sums(
            F.zip_with(gaps, matches, lambda gap, match: F.length(gap) + match.size)
        )
        spans = F.zip_with(
            matches,
            ends,
            lambda match, end: F.when(
                match.secret,
                F.struct(end - match.size, F.lit(priority), end, F.lit(kind)),
            ),
        )
        secret_spans = F.when(
            F.array_contains(matches.secret, True),
            F.array_compact(spans).cast(_SPANS_SCHEMA),
        )
        return secret_spans.otherwise(F.array().cast(_SPANS_SCHEMA))

    def classify_match(match: Column) -> Column:
        return F.struct(F.length(match).alias("size"), is_secret(match).alias("secret"))

    return let(
        F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), classify_match),
        compute_spans,
    )


def find_secret_spans(
    text: Column,
    rules: Sequence[PatternRule] = PATTERN_RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the ``kind``, ``start`` and ``end`` of each secret in a non-null text; see `scan_secrets`."""

    def find_pattern_spans(priority: int, rule: PatternRule) -> Column:
        def meets_min_length(match: Column) -> Column:
            captured = (
                F.regexp_extract(match, rule.pattern, rule.group)
                if rule.group
                else match
            )
            return F.length(captured) >= rule.min_length

        return _find_match_spans(
            text, rule.kind, priority, rule.pattern, meets_min_length
        )

    def find_entropy_spans(priority: int, char_class: CharacterClass) -> Column:
        def is_entropy_secret(run: Column) -> Column:
            is_allowed = (
                run.rlike("|".join(f"(?:{pattern})" for pattern in allow_list))
                if allow_list
                else F.lit(False)
            )
            # The tolerance stops rounding error in the running sum from rejecting a value exactly at the threshold.
            return ~is_allowed & (
                max_window_entropy(run, char_class) >= char_class.min_bits - 1e-9
            )

        return _find_match_spans(
            text, char_class.kind, priority, char_class.pattern, is_entropy_secret
        )

    span_arrays = [
        find_pattern_spans(*indexed_rule) for indexed_rule in enumerate(rules)
    ]
    span_arrays += [
        find_entropy_spans(*indexed_class)
        for indexed_class in enumerate(classes, len(rules))
    ]
    return F.transform(
        F.sort_array(F.concat(*span_arrays)),
        lambda span: F.struct(
            span.kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        ),
    )


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[PatternRule] = PATTERN_RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, an array of ``kind``, ``start`` and ``end`` structs.

    A span covers a rule's full match, or a full run of one character class that contains a high-entropy window.
    Offsets are zero-based, end-exclusive and counted in code points. Spans of different kinds may overlap; they
    are sorted by start, then by kind in the order given. ``allow_list`` patterns suppress entropy spans only.

    Null and empty texts have no secrets. Every row is scanned in full and independently, even if its
    ``doc_id`` is null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    spans = find_secret_spans(F.col("text"), rules, classes, allow_list)
    return select_texts(documents).select("doc_id", spans.alias("secrets"))
