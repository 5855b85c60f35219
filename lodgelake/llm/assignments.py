"""Extract assignments from source code and configuration, mapping each name to the literals in its value.

A single lexer covers the syntax common to most languages: `name = value` with any common operator or a type annotation,
`a, b = value, value`, `"name": value`, `table["name"] = value`, `#define NAME value`, `--name value`,
`<name>value</name>`, `setName("value")`, `call("name", "value")`, records such as `name: NAME, value: ...` and
passwords in URLs. Values may be lists or indented blocks. The input does not have to be syntactically valid.
"""

import re
from dataclasses import dataclass, field
from itertools import repeat

_NAME = r"[A-Za-z_][\w.-]*+"
_TARGET = re.compile(
    rf"""(?<![\w.-])(?:name|key)["']?[ \t]*+[:=][ \t]*+["']?(?P<record>{_NAME})["']?,?\s++["']?value["']?[ \t]*+[:=]
    | ^[ \t]*+(?:(?:var|const|local)[ \t]++)?(?P<several>{_NAME}(?:,[ \t]*+{_NAME})++)[ \t]++:?=(?=[ \t][^\n,]*+,)
    | (?<![\w.-])-{{0,2}}(?P<plain>{_NAME})(?:\[\d*+\] | ["']?\]?)
      (?::[ \t]*+&?[A-Za-z][A-Za-z\[\]<>?|]*+(?=[ \t]++=[ \t]) | [ \t]++string(?=[ \t]++=))?
      [ \t]*+(?P<operator>:=|=>|[+.?]=|<-|=(?!=)|:(?![:/]))(?:(?<==)\s++(?=["']))?
    | (?<![\w.-])--(?P<flag>{_NAME})[ \t]++(?!-)
    | ://[^\s:/@"']*+:(?P<login>[^\s/@"']++)@
    | ^[ \t]*+(?:\#define|ENV|setenv)[ \t]++(?P<defined>{_NAME})[ \t]
    | <(?P<element>{_NAME})>(?=[^<]*+</)
    | (?<!\w)(?:set|with)_?(?P<setter>[A-Za-z]\w*+)\(
    | \([ \t]*+["'](?P<argument>{_NAME})["'][ \t]*+,""",
    re.ASCII | re.MULTILINE | re.VERBOSE,
)
_NAME_GROUPS = (
    "record",
    "several",
    "plain",
    "flag",
    "defined",
    "element",
    "setter",
    "argument",
)
_TERM_PATTERN = r"""[ \t]*+(?:\(\s*+ | (?:Bearer|Basic)[ ]++)?(?:
      [bfruBFRU@$]{0,2}(?P<quote>\"\"\"|'''|`)(?P<long>(?s:.*?))(?P=quote)
    | [bfruBFRU@$]{0,2}(?:"(?P<double>(?:[^"\\\n]|\\.)*+)" | '(?P<single>(?:[^'\\\n]|\\.)*+)')
    | (?P<bare>(?:\$\{\w++\}|[^\s"'`,;<>()\[\]{}%s])++=*+)(?P<call>[(\[])?)"""
# Inside another value, such as a connection string or URL, key-value separators also terminate an unquoted term.
_TERM, _NESTED_TERM = (
    re.compile(_TERM_PATTERN % separators, re.VERBOSE) for separators in ("", "=:&")
)
_CONCAT_OR_FALLBACK = re.compile(
    r"""[ \t]*+(?:\+|\.\.?(?=[\s"'$])|\|\||\?\?|or\b|\\\n)\s*+ | [ \t]*+(?=["'])""",
    re.VERBOSE,
)
_LIST_START = re.compile(r"""[ \t]*+\[\s*+(?=["'])""")
_COMMA = re.compile(r"[ \t]*+,\s*+")
_YAML_BLOCK_SCALAR = re.compile(
    r"[ \t]++[|>][+-]?[ \t]*+\r?\n(?P<indent>[ \t]++)(?P<lines>[^\n]*+(?:\n(?P=indent)[^\n]*+)*+)"
)
# Functions that look up an external value. The first argument is a key or prompt, and the second is a default.
_LOOKUP_CALL = re.compile(
    r"config|env|fetch|find|get|input|load|lookup|open|prompt|read|setting",
    re.IGNORECASE,
)
_LOOKUP_KEY = re.compile(
    r"""\s*+(?:"[^"\n]*+"|'[^'\n]*+'|[\w.]*+)\s*+(?:[)\]]|(?P<default>,\s*+(?:default *+=)?))"""
)
_INTERPOLATION = re.compile(r"[$#]?\{(\w++)\}|\$([A-Za-z_]\w*+)|%(\w++)%", re.ASCII)
_ASSIGNMENT_MARKERS = ("=", ":", "<", "(", "--", "#define", "ENV", "setenv")


@dataclass
class Assignment:
    """An assigned name, the spans of the literals in its value, and the earlier assignments the value references.

    `length` and `characters` describe the full value after constants are substituted.
    """

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[int] = field(default_factory=list)
    length: int = 0
    characters: frozenset[str] = frozenset()
    quoted: bool = False


def parse_assignments(text: str) -> list[Assignment]:
    """Return the assignments in `text` in dependency order.

    A reference resolves to the most recent preceding assignment to that name. If there is none, it resolves to the
    last one in the text, since constants may be declared after use. Such forward references trigger a second pass,
    and the names of the first-pass assignments are cleared.
    """
    if not any(marker in text for marker in _ASSIGNMENT_MARKERS):
        return []
    lexer = _Lexer(text)
    lexer.read_text()
    if lexer.missed_constants():
        for assignment in lexer.assignments:
            assignment.name = ""
        lexer.read_text()
    return lexer.assignments


class _Lexer:
    def __init__(self, text: str):
        self.text = text
        self.assignments: list[Assignment] = []
        self._latest: dict[str, int] = {}
        self._unknown: set[str] = set()
        self._read_until = 0

    def read_text(self) -> None:
        self._read_until = 0
        for target in _TARGET.finditer(self.text):
            if target["login"]:
                assignment = Assignment("password", quoted=True)
                self._add_text(assignment, *target.span("login"))
                self.assignments.append(assignment)
            else:
                self._read_assignments(target)

    def missed_constants(self) -> bool:
        """Return whether any name was referenced before it was assigned."""
        return not self._unknown.isdisjoint(self._latest)

    def _read_assignments(self, target: re.Match) -> None:
        """Record one assignment per name when unpacking, or one per element when a list is assigned to a single name."""
        names = _COMMA.split(next(filter(None, target.group(*_NAME_GROUPS))))
        position = target.end()
        is_nested = position < self._read_until
        if not is_nested and (list_start := _LIST_START.match(self.text, position)):
            names = names if target["several"] else repeat(names[0])
            position = list_start.end()
        for name in names:
            assignment = Assignment(name)
            if target["operator"] in ("+=", ".=") and name in self._latest:
                self._add_source(assignment, self._latest[name])
            position = self._read_value(assignment, position, is_nested)
            self._read_until = max(self._read_until, position)
            self._latest[name] = self._latest[name.rpartition(".")[2]] = len(
                self.assignments
            )
            self.assignments.append(assignment)
            if not (comma := _COMMA.match(self.text, position)):
                break
            position = comma.end()

    def _read_value(
        self, assignment: Assignment, position: int, is_nested: bool
    ) -> int:
        """Parse the terms of a value and return its end offset. A nested value is limited to one term."""
        if not is_nested and (block := _YAML_BLOCK_SCALAR.match(self.text, position)):
            assignment.quoted = True
            self._add_text(assignment, *block.span("lines"))
            return block.end()
        end = position
        while term := (_NESTED_TERM if is_nested else _TERM).match(self.text, position):
            is_lookup = term["call"] == "[" or (
                term["call"] and _LOOKUP_CALL.search(term["bare"])
            )
            lookup_key = (
                _LOOKUP_KEY.match(self.text, term.end())
                if is_lookup and not is_nested
                else None
            )
            self._add_term(assignment, term)
            position = end = (lookup_key or term).end()
            if lookup_key and lookup_key["default"]:
                continue
            if is_nested or not (operator := _CONCAT_OR_FALLBACK.match(self.text, end)):
                break
            position = operator.end()
        return end

    def _add_term(self, assignment: Assignment, term: re.Match) -> None:
        if term["call"]:
            return
        source_indices = (
            [self._resolve(name) for name in term["bare"].strip("+").split("+")]
            if term["bare"]
            else [None]
        )
        if None in source_indices:
            assignment.quoted |= not term["bare"]
            self._add_text(assignment, *term.span(term.lastgroup))
        else:
            for source_index in source_indices:
                self._add_source(assignment, source_index)

    def _add_text(self, assignment: Assignment, start: int, end: int) -> None:
        for reference in _INTERPOLATION.finditer(self.text, start, end):
            if (
                source_index := self._resolve(reference[reference.lastindex])
            ) is not None:
                self._add_literal(assignment, start, reference.start())
                self._add_source(assignment, source_index)
                start = reference.end()
        self._add_literal(assignment, start, end)

    def _resolve(self, name: str) -> int | None:
        unqualified_name = name.rpartition(".")[2]
        if (
            index := self._latest.get(name, self._latest.get(unqualified_name))
        ) is None:
            self._unknown.add(unqualified_name)
        return index

    def _add_literal(self, assignment: Assignment, start: int, end: int) -> None:
        if start < end:
            assignment.literals.append((start, end))
            assignment.length += end - start
            assignment.characters |= set(self.text[start:end])

    def _add_source(self, assignment: Assignment, source_index: int) -> None:
        source = self.assignments[source_index]
        assignment.sources.append(source_index)
        # Cap at the text length: repeated self-concatenation grows exponentially without adding information.
        assignment.length = min(assignment.length + source.length, len(self.text))
        assignment.characters |= source.characters
        assignment.quoted |= source.quoted
