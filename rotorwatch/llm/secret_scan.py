"""Detect and redact credentials using only Spark built-in functions, without a shuffle.

Regex rules detect secrets with known formats. Other secrets are detected by entropy: a window
slides over each long run of a character class, and the run is reported if the Shannon entropy of
any window reaches that class's threshold, unless the run matches the allow-list. Character counts
are updated incrementally as the window slides, so the cost per step is independent of the window
size.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_repeat,
    coalesce,
    concat,
    element_at,
    expr,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from rotorwatch.llm.arrays import bind, running, text_end_offsets
from rotorwatch.llm.batches import sanitize_text

PLACEHOLDER = "[SECRET]"
# Minimum length of an alphanumeric key that can be detected by entropy.
KEY_WINDOW = 16
# Sums of count * log2(count) use fixed-point arithmetic to avoid accumulating rounding error.
_FIXED_POINT_UNIT = 2.0**-32


@dataclass(frozen=True)
class Rule:
    """Matches a `secret` of at least `min_length` characters directly after the prefix `lead`.

    Both are Java regular expressions without capturing groups.
    """

    kind: str
    secret: str
    lead: str = ""
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Flags runs of `alphabet` characters in which any `window` has at least `min_entropy` bits.

    An alphabet without uppercase letters is case-insensitive. `only` restricts the candidates with
    lookarounds that must match at the start of the run.
    """

    kind: str
    alphabet: str
    window: int
    min_entropy: float
    only: str = ""

    def candidates(self) -> Rule:
        """Build a rule that matches maximal runs of at least `window` characters."""
        char_pattern = (
            f"[{re.escape(''.join(sorted({*self.alphabet, *self.alphabet.upper()})))}]"
        )
        return Rule(
            self.kind,
            f"{char_pattern}{{{self.window},}}",
            f"(?<!{char_pattern}){self.only}",
        )


# Identifiers such as "base64encodedstring" and "getHTTP2Response" have the entropy of a short key.
# The first kind has few digit groups, several vowels and no long run of consonants.
_PRONOUNCEABLE_NAME_PATTERN = (
    r"(?i:(?![a-z0-9]*[b-df-hj-np-tv-xz]{5})(?=(?:[b-df-hj-np-tv-z0-9]*+[aeiou]){4})"
    r"(?:[a-z]*+[0-9]*+){2})"
)
_CAMEL_CASE_PATTERN = r"(?:[A-Z]?[a-z]{3,}+|[A-Z][a-z]{2}|[A-Z]{2,}(?![a-z])|[0-9]++)++"


def _build_key_lookahead(pattern: str, *exclusions: str) -> str:
    """Build a lookahead for long words matching `pattern`, except hex, identifiers and `exclusions`."""
    start = f"(?<![A-Za-z0-9])(?=[A-Za-z0-9]{{{KEY_WINDOW}}})"
    end = "(?![A-Za-z0-9])"
    exclude_pattern = "|".join(
        ["[0-9a-fA-F]++", _PRONOUNCEABLE_NAME_PATTERN, *exclusions]
    )
    return f"{start}(?=(?:{pattern}){end})(?!(?:{exclude_pattern}){end})"


RULES = (
    Rule(
        "assign",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        secret=r"[A-Za-z0-9+/_.=-]+",
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
_BASE32 = "[a-z2-7]++|[A-Z2-7]++"
_BASE36 = "[a-z0-9]++|[A-Z0-9]++"
# Runs with too few windows (or none) to reliably reach the base64 entropy threshold.
_SHORT_RUN_PATTERN = "(?<![+/_-])[A-Za-z0-9]{1,31}+(?![+/_-])"
# A random window has about 4.25 bits in base64, 3.35 in hex, and 3.6 to 3.8 in the other classes.
CHARACTER_CLASSES = (
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
    CharacterClass("entropy_hex", string.digits + "abcdef", 20, 3.0),
    CharacterClass(
        "entropy_base32",
        string.ascii_lowercase + "234567",
        KEY_WINDOW,
        3.0,
        _build_key_lookahead(_BASE32),
    ),
    CharacterClass(
        "entropy_base36",
        string.ascii_lowercase + string.digits,
        KEY_WINDOW,
        3.1,
        _build_key_lookahead(_BASE36, _BASE32),
    ),
    CharacterClass(
        "entropy_base62",
        string.ascii_letters + string.digits,
        KEY_WINDOW,
        3.3,
        _build_key_lookahead(_SHORT_RUN_PATTERN, _BASE36, _CAMEL_CASE_PATTERN),
    ),
)
# Java regular expressions. A run that contains a match skips the entropy check.
ALLOW_LIST = (
    # Words, and identifiers or paths made of words and numbers.
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[/_+-])++$",
    r"^[/_+-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++)?+[0-9]*+(?:[/_+-]|$))++$",
    # UUIDs, and integrity hashes in lock files and web pages.
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(?:1|256|384|512)-",
    # Documentation placeholders and sequential characters.
    r"(?i)example|placeholder|changeme|xxxxxx|abcdefgh|0123456789",
)


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets by regex and entropy. The allow-list never suppresses a rule match.

    With `whole_matches`, a secret's span includes its rule's prefix, such as `password=`.
    """

    rules: Sequence[Rule] = RULES
    character_classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    whole_matches: bool = False

    def scan(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add a `secrets` array, sorted by start offset and then by rule and class order.

        Each entry has a `kind`, a `start` and an exclusive `end` in code points, and the UTF-8
        offsets `byte_start` and `byte_end`. Only secrets of different kinds can overlap. Secret
        values are not included in the array. Null text has no secrets.
        """
        return docs.withColumn("secrets", bind(sanitize_text(text), self._secrets))

    def redact(
        self, docs: DataFrame, placeholder: str = PLACEHOLDER, text: str = "text"
    ) -> DataFrame:
        """Replace secrets with `placeholder`, merging overlaps. Clean or null text is unchanged."""

        def redact_text(sanitized: Column) -> Column:
            return bind(
                self._secrets(sanitized),
                lambda secrets: when(
                    size(secrets) > 0, _redact_secrets(sanitized, secrets, placeholder)
                ),
            )

        return docs.withColumn(
            text, coalesce(bind(sanitize_text(text), redact_text), text)
        )

    def _secrets(self, text: Column) -> Column:
        def find_by_rule(rule: Rule) -> Column:
            matches = _find_rule_matches(text, rule, self.whole_matches)
            return F.filter(matches, lambda m: length(m["value"]) >= rule.min_length)

        def find_by_entropy(character_class: CharacterClass) -> Column:
            runs = _find_rule_matches(text, character_class.candidates())
            return F.filter(
                runs, lambda m: self._is_random(m["value"], character_class)
            )

        def add_sort_keys(rank: int, matches: Column) -> Column:
            return transform(
                matches,
                lambda m: struct(
                    m["start"].alias("at"), lit(rank).alias("rank"), m.alias("m")
                ),
            )

        matches_by_kind = [
            *map(find_by_rule, self.rules),
            *map(find_by_entropy, self.character_classes),
        ]
        sorted_matches = sort_array(
            concat(*[add_sort_keys(*pair) for pair in enumerate(matches_by_kind)])
        )
        return transform(sorted_matches, lambda entry: entry["m"].dropFields("value"))

    def _is_random(self, run: Column, character_class: CharacterClass) -> Column:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in self.allow_list)
        is_allowed = run.rlike(allow_pattern) if allow_pattern else lit(False)
        is_high_entropy = (
            max_window_entropy(run, character_class) >= character_class.min_entropy
        )
        return when(is_allowed, False).otherwise(is_high_entropy)


def max_window_entropy(run: Column, character_class: CharacterClass) -> Column:
    """Compute the maximum sliding-window entropy, in bits, of a run at least one window long.

    A window of width w has entropy log2(w) - sum(count * log2(count)) / w. Each step changes two
    counts, and therefore only two terms of the sum.
    """
    alphabet = character_class.alphabet
    width = character_class.window
    terms = [
        round(count * math.log2(count or 1) / _FIXED_POINT_UNIT)
        for count in range(width + 1)
    ]
    term_lookup = expr(f"array({', '.join(f'{term}L' for term in terms)})")

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def update_count(state: Column, char_id: Column, delta: int) -> Column:
        counts = state["counts"]
        old_count = element_at(state["counts"], char_id)
        before = F.slice(counts, 1, char_id - 1)
        after = F.slice(counts, char_id + 1, len(alphabet))
        total = (
            state["total"]
            + get(term_lookup, old_count + delta)
            - get(term_lookup, old_count)
        )
        # Update the minimum just before removing a character, when the window is full.
        min_total = (
            least(state["least"], state["total"]) if delta < 0 else state["least"]
        )
        return build_state(
            concat(before, array(old_count + delta), after), total, min_total
        )

    def slide_window(char_ids: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            trimmed = when(i < width, state).otherwise(
                update_count(state, get(char_ids, i - width), -1)
            )
            return bind(trimmed, lambda acc: update_count(acc, get(char_ids, i), 1))

        zeros = array_repeat(lit(0), len(alphabet))
        return aggregate(
            sequence(lit(0), size(char_ids) - 1),
            build_state(zeros, lit(0).cast("long"), lit(terms[-1]).cast("long")),
            step,
            lambda acc: math.log2(width)
            - least(acc["least"], acc["total"]) * _FIXED_POINT_UNIT / width,
        )

    normalized = lower(run) if alphabet == alphabet.lower() else run
    return bind(
        transform(split(normalized, ""), lambda c: instr(lit(alphabet), c)),
        slide_window,
    )


def _find_rule_matches(
    text: Column, rule: Rule, include_prefix: bool = False
) -> Column:
    """Find a rule's leftmost non-overlapping matches, optionally including the prefix in each span.

    No built-in function returns all match offsets, so they are derived from the cumulative lengths
    of the matches and the gaps between them.
    """
    pattern = lit(f"(?:{rule.lead})({rule.secret})")

    def build_match_struct(value: Column, match: Column, end: Column) -> Column:
        span = match if include_prefix else value
        return struct(
            lit(rule.kind).alias("kind"),
            (end["chars"] - length(span)).alias("start"),
            end["chars"].alias("end"),
            (end["bytes"] - octet_length(span)).alias("byte_start"),
            end["bytes"].alias("byte_end"),
            value.alias("value"),
        )

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = text_end_offsets(
            zip_with(gaps, matches, lambda gap, match: concat(gap, match))
        )
        match_structs = zip_with(
            regexp_extract_all(text, pattern, 1),
            zip_with(
                matches, ends, lambda m, end: struct(m.alias("match"), end.alias("end"))
            ),
            lambda value, entry: build_match_struct(
                value, entry["match"], entry["end"]
            ),
        )
        return when(size(matches) > 0, match_structs).otherwise(array())

    return bind(regexp_extract_all(text, pattern, 0), add_offsets)


def _redact_secrets(text: Column, secrets: Column, placeholder: str) -> Column:
    """Redact by byte offset, since slicing by code point would rescan the text for every secret."""

    def join_segments(data: Column, end_offsets: Column) -> Column:
        def redact_segment(secret: Column, i: Column) -> Column:
            prev_end = coalesce(get(end_offsets, i - 1), lit(0))
            gap = substring(data, prev_end + 1, secret["byte_start"] - prev_end).cast(
                "string"
            )
            return when(secret["byte_start"] >= prev_end, concat(gap, lit(placeholder)))

        suffix = substr(data, array_max(end_offsets) + 1).cast("string")
        return concat(array_join(transform(secrets, redact_segment), ""), suffix)

    max_ends = running(secrets["byte_end"], greatest)
    return bind(
        text.cast("binary"),
        lambda data: bind(max_ends, lambda ends: join_segments(data, ends)),
    )
