"""Extract name-literal pairs from source code, configuration and surrounding prose.

A single lenient lexer handles syntax common to most languages: `name = value`, `name: value`, `:=`
and `=>`, quoted keys, subscripts and type annotations. It also parses `#define`, XML elements,
command-line flags, setters, `name`/`value` entries and URL passwords. Literals may span lines in
triple quotes, backticks or a YAML block. Values are propagated through earlier constants,
`+` concatenation, `${NAME}` interpolation and lookup defaults, so a literal is associated with
every name it is assigned to, directly or indirectly.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

# Values are truncated to this length for scoring. Spans always cover the full literal.
_MAX_SCORED_CHARS = 256
_MAX_TARGET_LENGTH = 160

# A value such as a connection string or URL can contain nested statements.
_MAX_NESTING = 2

_NAME = r"[A-Za-z_][\w.-]*+"

# Anchor each statement on its rarest token, so prose is skipped in a single scan.
_STATEMENT = re.compile(
    rf"""[:=#<(-](?:
        (?<=:)//[^\s/:@]*+:(?P<url_password>[^\s/@]++)@
      | (?P<operator>(?<=:)(?<!::)(?![:/])=?|(?<==)(?<![=!<>]=)(?!=)>?)
      | (?<=\#)define[ \t]++(?P<macro>\w++)[ \t]
      | (?<=<)(?P<tag>{_NAME})>(?P<content>[^<>\n]++)</
      | (?<=-)-(?P<flag>{_NAME})[ \t]++(?![-=:])
      | (?<=\()["'](?P<argument>{_NAME})["'][ \t]*+,
      | (?<=\w\()(?P<call>)
    )""",
    re.VERBOSE | re.ASCII,
)

# Matched against the reversed text before an operator: an optional type, then the name.
_REVERSED_TARGET = re.compile(
    r"""[ \t]*+(?:(?i:rts&?|gnirts|setyb|lanif)[ \t]*+:|\]\d*\[)?\]?["']?([\w.-]++)""",
    re.ASCII,
)

_SETTER = re.compile(r"(?:^|\.)(?i:set|with)[A-Z_]\w*+$", re.ASCII)

# Fields that supply the value's name in an entry such as `<add key="..." value="..."/>`.
_NAMING_FIELDS = ("name", "key")

_OPERAND = re.compile(
    r"""[ \t]*+(?:
        [bfru@]?(?P<quote>(?P<multiline>\"\"\"|'''|`)|["'])
        (?P<quoted>(?:\\[\s\S]|(?!(?P=quote))(?(multiline)[^\\]|[^\\\n]))*+)(?P=quote)
      | (?:(?:Basic|Bearer|Token)[ \t]++)?
        (?P<bare>(?:\$\{\w++\}|[^\s"'`,;&(){}\[\]<>])++)(?P<call>[(\[])?
    )(?P<plus>[ \t]*+\+\s*+|[ \t]++\.[ \t]++)?""",
    re.VERBOSE | re.ASCII,
)

_YAML_BLOCK = re.compile(
    r"[ \t]++[|>][+-]?[ \t\r]*+\n(?P<indent> ++)(?P<block>[^\r\n]*+(?:\r?\n(?P=indent)[^\r\n]*+)*+)"
)

# The lookup before a default value, as in `os.getenv("NAME") or` and `process.env.NAME ||`.
_LOOKUP = re.compile(
    r"[ \t]*+[\w$]++(?=[.(\[])[\w.]*+(?:[(\[][^()\[\]\n]*+[)\]])?[ \t]*+(?:or\b|\|\||\?\?)",
    re.ASCII,
)

_INTERPOLATION = re.compile(r"\$?\{(\w+)\}|\$(\w+)", re.ASCII)


class Value(NamedTuple):
    """An evaluated expression: a literal with its source span, or a concatenation of values."""

    text: str
    span: tuple[int, int] | None = None
    parts: tuple["Value", ...] = ()
    is_quoted: bool = False


def find_assignments(text: str) -> list[tuple[str, Value]]:
    """Return `(name, value)` pairs in source order. References resolve to the latest assignment."""
    assignments = []
    for name, value in _parse_statements(text, 0, len(text), constants={}, depth=0):
        if (
            name.lower() == "value"
            and assignments
            and assignments[-1][0].lower() in _NAMING_FIELDS
        ):
            name = assignments.pop()[1].text
        assignments.append((name, value))
    return assignments


def _parse_statements(
    text: str, position: int, end: int, constants: dict[str, Value], depth: int
) -> Iterator[tuple[str, Value]]:
    while statement := _STATEMENT.search(text, position, end):
        position = statement.end()
        name = _parse_target(text, statement)
        if not name:
            continue
        if statement.lastgroup in ("url_password", "content"):
            value = _resolve_literal(statement, statement.lastgroup, constants)
        elif block := _YAML_BLOCK.match(text, position, end):
            value = _resolve_literal(block, "block", constants)
            position = block.end()
        else:
            lookup = _LOOKUP.match(text, position)
            value, position = _parse_expression(
                text, lookup.end() if lookup else position, constants
            )
        if value:
            constants[name] = value
            yield name, value
        else:
            constants.pop(name, None)
        if depth < _MAX_NESTING:
            yield from _parse_statements(
                text, statement.end(), position, constants, depth + 1
            )


def _parse_target(text: str, statement: re.Match) -> str | None:
    if statement.lastgroup == "url_password":
        return "url.password"
    if statement.lastgroup not in ("operator", "call"):
        return statement["tag"] or statement[statement.lastgroup]
    prefix = text[max(statement.start() - _MAX_TARGET_LENGTH, 0) : statement.start()]
    target = _REVERSED_TARGET.match(prefix[::-1])
    name = target[1][::-1].strip("-.") if target else ""
    return name if statement.lastgroup == "operator" or _SETTER.search(name) else None


def _parse_expression(
    text: str, position: int, constants: dict[str, Value]
) -> tuple[Value | None, int]:
    """Parse concatenated literals and constants, up to any call. Return the value and end offset."""
    parts = []
    while (operand := _OPERAND.match(text, position)) and not operand["call"]:
        position = operand.end()
        is_concatenated = bool(parts or operand["plus"])
        if operand["quote"]:
            parts.append(_resolve_literal(operand, "quoted", constants))
        elif operand["bare"] in constants:
            parts.append(constants[operand["bare"]])
        elif not is_concatenated:
            parts.append(_resolve_literal(operand, "bare", constants))
        if not operand["plus"]:
            break
    else:
        position = operand.end("bare") if operand else position
    return (_concat_values(parts) if parts else None), position


def _resolve_literal(match: re.Match, group: str, constants: dict[str, Value]) -> Value:
    """Return the matched literal with interpolated constants replaced by their values."""
    (position, end), parts = match.span(group), []

    def slice_literal(stop: int) -> Value:
        truncated = match.string[position : min(stop, position + _MAX_SCORED_CHARS)]
        return Value(truncated, (position, stop), is_quoted=group != "bare")

    for reference in _INTERPOLATION.finditer(match.string, position, end):
        if constant := constants.get(reference[reference.lastindex]):
            parts += [slice_literal(reference.start()), constant]
            position = reference.end()
    return _concat_values([part for part in (*parts, slice_literal(end)) if part.text])


def _concat_values(parts: list[Value]) -> Value:
    if len(parts) == 1:
        return parts[0]
    text = "".join(part.text for part in parts)[:_MAX_SCORED_CHARS]
    return Value(
        text, parts=tuple(parts), is_quoted=any(part.is_quoted for part in parts)
    )
