"""Parse assignments of literals to names, using syntax common to most code and config formats.

Supports `name = value` with `=`, `:`, `:=` or `=>`, quoted, dotted or type-annotated names,
`--flag value` and `<name>value</name>`. A value is a quoted or bare literal, a previously assigned
name, or a concatenation of those with `+` or `.`. `${name}` and `$name` references are resolved too.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

_NAME = r"[A-Za-z_][\w.-]*+"
_TARGET = re.compile(
    rf"""
      (?<![\w.-]) -{{0,2}} (?P<name>{_NAME}) ["']? \]?
        (?: [ \t]*: [ \t]* &? (?:[A-Z]\w*+|str|string|bytes) (?:\[\w++\]|\?)? (?=[ \t]+=[ \t]) )?
        [ \t]*+ (?: := | => | =(?![=~]) | :(?!:|//) ) [ \t]*+
    | (?<![\w-]) -- (?P<flag>{_NAME}) [ \t]++ (?!-)
    | < (?P<tag>{_NAME}) > [ \t]*+
    """,
    re.ASCII | re.VERBOSE,
)
_TERM = re.compile(
    r"""
    (?: \( \s*+ )?
    (?: [bfru]{0,2} (?P<quote>"{3}|'{3}|`) (?P<long> .*? ) (?P=quote)
      | [bfru]{0,2} " (?P<double> (?:[^"\\\n]|\\.)*+ ) "
      | [bfru]{0,2} ' (?P<single> (?:[^'\\\n]|\\.)*+ ) '
      | (?P<bare> (?: \$\{[\w.-]++\} | [^\s"'`,;&<>()\[\]{}] )++ ) (?![(\[])
    )
    """,
    re.ASCII | re.VERBOSE | re.DOTALL,
)
_CONCAT_OPERATOR = re.compile(
    r"""[ \t]*+\+\s*+ | [ \t]++\.[ \t]++ | (?<=["'])[ \t]++(?=["'][^"'\n]*+["'](?![ \t]*[:=]))""",
    re.VERBOSE,
)
_REFERENCE = re.compile(r"\$?\{([A-Za-z_][\w.-]*+)\}|\$([A-Za-z_]\w*+)", re.ASCII)


class Literal(NamedTuple):
    """The span of a literal's content in the text, as code point offsets with an exclusive end."""

    start: int
    end: int
    quoted: bool


class Assignment(NamedTuple):
    """An assigned name, the literals in its value, and the indices of assignments it references.

    Values are never expanded, since a few lines of `a = a + a` would exhaust memory.
    """

    name: str
    literals: tuple[Literal, ...]
    sources: tuple[int, ...]


def read_assignments(text: str) -> list[Assignment]:
    """Return all constant assignments in order. Names resolve to their latest prior assignment."""
    assignments: list[Assignment] = []
    constants: dict[str, int] = {}
    position = lexed_until = 0
    while target := _TARGET.search(text, position):
        name = target[target.lastgroup]
        position = target.end()
        parts, cursor = [], position
        while term := _TERM.match(text, cursor):
            parts += _resolve_term(text, term, constants)
            # Rescan a bare word if it could be the next assignment target, as in `Note: pwd=...`.
            is_new_word = term.lastgroup == "bare" and term.start() >= lexed_until
            if not (is_new_word and _TARGET.match(text, term.start("bare"))):
                position = term.end()
            lexed_until = term.end()
            if not (concat_match := _CONCAT_OPERATOR.match(text, term.end())):
                break
            cursor = concat_match.end()
        constants.pop(name, None)
        if parts:
            literals = tuple(part for part in parts if isinstance(part, Literal))
            sources = tuple(part for part in parts if isinstance(part, int))
            constants[name] = len(assignments)
            assignments.append(Assignment(name, literals, sources))
    return assignments


def _resolve_term(
    text: str, term: re.Match, constants: dict[str, int]
) -> Iterator[Literal | int]:
    """Yield the assignment indices that a term references and the literal spans around them."""
    (start, end), quoted = term.span(term.lastgroup), term.lastgroup != "bare"
    if not quoted and text[start:end] in constants:
        yield constants[text[start:end]]
        return
    for reference in _REFERENCE.finditer(text, start, end):
        if (name := reference[reference.lastindex]) in constants:
            if start < reference.start():
                yield Literal(start, reference.start(), quoted)
            yield constants[name]
            start = reference.end()
    if start < end:
        yield Literal(start, end, quoted)
