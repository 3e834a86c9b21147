"""Detect and redact credentials.

Texts are lexed into name-literal pairs (see `find_assignments`). A literal is a secret if it is
assigned to a sensitive name, directly or indirectly, and looks like a credential rather than a word
or placeholder. Matches of three regexes are also reported, to catch keys outside such assignments.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce
from pyspark.sql.pandas.types import from_arrow_type

from meterline.llm.assignments import Value, find_assignments
from meterline.llm.documents import valid_utf8_text

PATTERN_KINDS = ("assign", "access", "hex")
LITERAL = "literal"
DEFAULT_MIN_SCORE = 0.5

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_LENGTH = 12
_BARE_KEYS = {
    "access": re.compile("AKIA[A-Z0-9]{14,}"),
    "hex": re.compile("[0-9a-f]{16,}"),
}

# Confidence that a name holds a credential. Looked up by the name's last two words concatenated,
# falling back to its last word.
_SENSITIVITY = {
    **dict.fromkeys(
        ["password", "passwd", "passphrase", "secret", "secretkey", "privatekey"], 1.0
    ),
    **dict.fromkeys(
        ["apikey", "accesskey", "signingkey", "encryptionkey", "masterkey"], 1.0
    ),
    **dict.fromkeys(
        ["token", "pwd", "credential", "credentials", "authorization", "bearer"], 0.9
    ),
    **dict.fromkeys(["pass", "auth", "sessionid", "cookie", "salt", "dsn"], 0.7),
    "key": 0.55,
    **dict.fromkeys(
        ["publickey", "primarykey", "foreignkey", "partitionkey", "sortkey"], 0.0
    ),
    **dict.fromkeys(["cachekey", "pagetoken"], 0.0),
}
# Name suffixes that indicate a variant of the value, rather than metadata such as `token_url`.
_QUALIFIERS = {
    "value",
    "str",
    "string",
    "hex",
    "base",
    "b",
    "prod",
    "live",
    "old",
    "new",
}
_NAME_WORD = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# Matches placeholders, references to a credential's location, and code between two string literals.
_PLACEHOLDER = re.compile(
    r"""^(?: null | none | true | false | undefined | password | secret )$
      | ^(?: [<\[{].*[>\]}] | %.*[%s] | \$[{(]?\w+[})]? | \+[\w.]+\+ )$
      | ^(?: \w+:// | [.~]{0,2}/[a-z]+/ )
      | change.?me | your[_ -] | example | placeholder | redacted | x{4} | \*{3} | \.{3}""",
    re.VERBOSE | re.IGNORECASE,
)
_PEM_ARMOUR = re.compile("-----[A-Z ]+-----")
_WORD_GAP = re.compile(r"(?<=\S) +(?=\S)")
_PLAIN_WORD = re.compile(
    r"\W*(?:[^\W\d_][^\W\dA-Z_]*|[A-Z_]+|[a-z]+(?:[._][a-z]+)+)\W*"
)

_SECRETS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value_start": pa.int64(),
            "name": pa.string(),
            "score": pa.float64(),
        }
    )
)


class Secret(NamedTuple):
    """A secret's [start, end) span in code points. Text before `value_start` is only its label."""

    kind: str
    start: int
    end: int
    value_start: int
    name: str | None = None
    score: float = 1.0


def scan_secrets(docs: DataFrame, min_score: float = DEFAULT_MIN_SCORE) -> DataFrame:
    """Add a `secrets` column containing an array of `Secret` structs sorted by start and kind.

    Spans of different kinds may overlap. Secret values are not copied into the result. Null or
    empty text produces an empty array. No shuffle is required.
    """

    @arrow_udf(from_arrow_type(_SECRETS_TYPE))
    def scan_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secrets(text.as_py(), min_score) for text in texts], _SECRETS_TYPE
        )

    return docs.withColumn("secrets", scan_udf.asNondeterministic()(valid_utf8_text()))


def redact_secrets(
    docs: DataFrame, marker: str = "[SECRET]", min_score: float = DEFAULT_MIN_SCORE
) -> DataFrame:
    """Replace each secret value in `text` with `marker`, preserving all rows and null texts."""

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_redact_text(text.as_py(), marker, min_score) for text in texts],
            pa.string(),
        )

    redacted = redact_udf.asNondeterministic()(valid_utf8_text())
    return docs.withColumn("text", coalesce(redacted, "text"))


def find_secrets(text: str, min_score: float = DEFAULT_MIN_SCORE) -> list[Secret]:
    secrets = [*_pattern_matches(text), *_assigned_literals(text, min_score)]
    return sorted(secrets, key=lambda secret: secret.start)


def name_sensitivity(name: str) -> float:
    """Score the sensitivity of a snake_case, camelCase, kebab-case or dotted name from 0 to 1."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    while words and words[-1] in _QUALIFIERS:
        words.pop()
    last_two_words, last_word = ("".join(words[-count:]) for count in (2, 1))
    return _SENSITIVITY.get(last_two_words, _SENSITIVITY.get(last_word, 0.0))


def _pattern_matches(text: str) -> Iterator[Secret]:
    if ":" in text or "=" in text:
        for match in _ASSIGN.finditer(text):
            if len(match[2]) >= _MIN_ASSIGNED_LENGTH:
                yield Secret("assign", *match.span(), match.start(2), match[1])
    for kind, pattern in _BARE_KEYS.items():
        for match in pattern.finditer(text):
            yield Secret(kind, *match.span(), match.start())


def _assigned_literals(text: str, min_score: float) -> Iterator[Secret]:
    """Yield each secret literal once, with the highest-scoring name it is assigned to."""
    candidates = [
        (weight * _credential_score(value), name, value)
        for name, value in find_assignments(text)
        if (weight := name_sensitivity(name))
    ]
    visited = set()
    for score, name, value in sorted(candidates, key=lambda candidate: -candidate[0]):
        stack = [value] if score >= min_score else []
        while stack:
            part = stack.pop()
            if id(part) not in visited:
                visited.add(id(part))
                stack += part.parts
                if part.span:
                    yield Secret(LITERAL, *part.span, part.span[0], name, score)


def _credential_score(value: Value) -> float:
    """Score how credential-like a value is, from 0 up to 1 at 64 bits of character entropy."""
    text = _PEM_ARMOUR.sub("", value.text).strip()
    is_prose = (
        len(_WORD_GAP.findall(text)) > 3
        if value.is_quoted
        else _PLAIN_WORD.fullmatch(text)
    )
    if len(text) < 4 or is_prose or _PLACEHOLDER.search(text):
        return 0.0
    entropy_bits = sum(
        count * math.log2(len(text) / count) for count in Counter(text).values()
    )
    return min(0.4 + 0.6 * entropy_bits / 64, 1.0)


def _redact_text(text: str, marker: str, min_score: float) -> str | None:
    """Return the redacted text, or None if there is nothing to redact."""
    parts, position = [], 0
    for start, end in sorted(
        (s.value_start, s.end) for s in find_secrets(text, min_score)
    ):
        if start > position or not parts:
            parts += [text[position:start], marker]
        position = max(position, end)
    return "".join([*parts, text[position:]]) if parts else None
