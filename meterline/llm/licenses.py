"""License detection using an ordered list of signature rules.

Each rule is a regular expression over a text's normalised words, evaluated only if the text
contains the rule's keyword. Detections can overlap, e.g. "general public license" and "lesser
general public license version 3". A detection contained in another of equal or higher priority is
suppressed.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from importlib.resources import files
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    arrow_udf,
    coalesce,
    lit,
    sort_array,
)
from pyspark.sql.pandas.types import from_arrow_type

from meterline.llm.documents import text_or_empty, with_struct_fields

# Label for rules that exist only to suppress other matches.
NO_LICENSE = "-"

_SHORTHANDS = {
    "{V}": r"(?:version |ver |v ?)?",
    "{LATER}": r"(?:of the licen[cs]e )?or (?:at your option )?(?:any )?(?:later|newer|higher)",
    "{FSF}": r"(?:as published by the free software foundation )?(?:either )?",
    "{GAP}": r"(?:[^ ]+ ){0,12}?",
}

# Words consist of ASCII letters, digits and any non-ASCII bytes.
_NORMALISATION_TABLE = bytes(
    n if n > 0x7F or chr(n).isalnum() else 0x20 for n in range(256)
).lower()

# UTF-8 sequences that rules treat like ASCII punctuation: the no-break space, guillemets, U+2000 to
# U+203F (typographic spaces, dashes and quotes), and CJK spaces, commas, full stops and brackets.
_TYPOGRAPHY = re.compile(
    rb"\xc2[\xa0\xab\xbb]|\xe2\x80[\x80-\xbf]|\xe3\x80[\x80-\x82\x88-\x91]|\xef\xbc[\x88\x89\x8c]"
)

_DETECTION_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "start_word": pa.int64(),
        "end_word": pa.int64(),
        "confidence": pa.float64(),
        "suppressed": pa.bool_(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "detections": pa.list_(_DETECTION_TYPE)}
)


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float


class Detection(NamedTuple):
    label: str
    phrase: str
    start_word: int
    end_word: int
    confidence: float
    suppressed: bool


def parse_rules(text: str) -> list[Rule]:
    """Parse rules in the format documented in `license_rules.txt`."""
    rules, priority, confidence = [], 0, 0.5
    for line in map(str.strip, text.splitlines()):
        if section := re.match(r"\[(\d+) ([\d.]+)]", line):
            priority = int(section[1])
            confidence = float(section[2])
        elif line and not line.startswith("#"):
            label, keyword, pattern = line.split(maxsplit=2)
            for shorthand, expansion in _SHORTHANDS.items():
                pattern = pattern.replace(shorthand, expansion)
            rules.append(Rule(label, keyword, pattern, priority, confidence))
    return rules


def standard_rules() -> list[Rule]:
    return parse_rules(
        files(__package__).joinpath("license_rules.txt").read_text("utf-8")
    )


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add `n_words`, `detections`, `licenses` and `score`, without a shuffle.

    `licenses` holds the sorted, distinct labels of unsuppressed license detections, and `score` is
    their highest confidence. Null or empty text has no detections and a score of 0.

    `detections` is in text order and includes suppressed matches. Word offsets are zero-based and
    end-exclusive. Only ASCII separators delimit words for counting, so a `phrase` retains any
    typographic punctuation. If two matches have the same span and priority, the earlier rule takes
    precedence.
    """
    scanner = LicenseScanner(standard_rules() if rules is None else rules)

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.scan(text.as_py()) for text in texts], _SCAN_RESULT_TYPE
        )

    license_hits = F.filter(
        "detections", lambda hit: ~hit.suppressed & (hit.label != NO_LICENSE)
    )
    scanned = with_struct_fields(
        docs,
        scan.asNondeterministic()(text_or_empty().cast("binary")),
        _SCAN_RESULT_TYPE.names,
    )
    return scanned.withColumns(
        {
            "licenses": distinct_labels(license_hits),
            "score": coalesce(array_max(license_hits["confidence"]), lit(0.0)),
        }
    )


def distinct_labels(detections: Column) -> Column:
    return sort_array(array_distinct(detections["label"]))


class _RuleMatch(NamedTuple):
    """A rule match with term offsets. Terms are words split further on typographic punctuation."""

    start: int
    end: int
    rule_number: int


class LicenseScanner:
    """Applies rules to a single text, compiling each pattern when its keyword is first seen."""

    def __init__(self, rules: Iterable[Rule]):
        self._rules = list(rules)
        self._gated_by = defaultdict(list)
        for rule_number, rule in enumerate(self._rules):
            self._gated_by[rule.keyword.encode()].append(rule_number)
        self._keywords = frozenset(self._gated_by)
        self._patterns: dict[int, re.Pattern] = {}

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the word count and detections for `text`."""
        normalised = text.translate(_NORMALISATION_TABLE)
        words, (cleaned, num_replacements) = normalised.split(), _TYPOGRAPHY.subn(
            b" ", normalised
        )
        terms = cleaned.split() if num_replacements else words
        keywords = self._keywords.intersection(terms)
        if not keywords:
            return len(words), []
        search_text = b" ".join([b"", *terms, b""])
        rule_numbers = [
            rule_number
            for keyword in keywords
            for rule_number in self._gated_by[keyword]
        ]
        hits = [
            hit
            for rule_number in rule_numbers
            for hit in self._hits(rule_number, search_text)
        ]
        term_to_word = (
            _term_to_word_indices(words) if num_replacements else range(len(words))
        )
        detections = []
        for hit, rule, suppressed in self._resolved(hits):
            start = term_to_word[hit.start]
            end = term_to_word[hit.end - 1] + 1
            span = b" ".join(words[start:end]).decode(errors="replace"), start, end
            detections.append(Detection(rule.label, *span, rule.confidence, suppressed))
        return len(words), detections

    def _hits(self, rule_number: int, search_text: bytes) -> Iterator[_RuleMatch]:
        if rule_number not in self._patterns:
            self._patterns[rule_number] = re.compile(
                f" ({self._rules[rule_number].pattern})(?= )".encode()
            )
        byte_offset = term_index = 0
        for match in self._patterns[rule_number].finditer(search_text):
            term_index += search_text.count(b" ", byte_offset, match.start())
            byte_offset = match.start()
            yield _RuleMatch(term_index, term_index + match[0].count(b" "), rule_number)

    def _resolved(
        self, hits: list[_RuleMatch]
    ) -> Iterator[tuple[_RuleMatch, Rule, bool]]:
        """Yield each match with its rule and whether it is suppressed.

        One pass is enough, because each match sorts after every match that could suppress it.
        """

        def outermost_first(hit: _RuleMatch) -> tuple:
            priority = self._rules[hit.rule_number].priority
            return hit.start, -hit.end, -priority, hit.rule_number

        max_end_by_priority: dict[int, int] = {}
        for hit in sorted(hits, key=outermost_first):
            rule = self._rules[hit.rule_number]
            suppressed = any(
                priority >= rule.priority and max_end >= hit.end
                for priority, max_end in max_end_by_priority.items()
            )
            if not suppressed:
                max_end_by_priority[rule.priority] = hit.end
            yield hit, rule, suppressed


def _term_to_word_indices(words: list[bytes]) -> list[int]:
    return [
        i for i, word in enumerate(words) for term in _TYPOGRAPHY.split(word) if term
    ]
