"""Extract constant assignments from source code and configuration files.

A single lexer covers the syntax common to Python, JavaScript, Java, Go, C, shell, Dockerfiles,
JSON, YAML, TOML, INI and XML. Parsing never fails: anything that is not an assignment, including
prose, is skipped.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

# Each token kind has a one-letter code, so statements can be matched with regexes over the codes:
# s string, d directive, f fallback, n name, b index or size in brackets, o comparison, a append,
# e equals, p plus, l newline. Any other character is its own code.
_TOKEN = re.compile(
    r"""(?P<s>(?<!\w)[rbfu@]{0,2}(?P<quote>\"\"\"|'''|["'`])
            (?P<body>(?:(?<=\"\"\")|(?<='''))[\s\S]*?|(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote))
       |(?P<d>\#[ \t]*define\b|\b(?:ENV|ARG|setenv)\b|(?<!\S)--(?=\w))
       |(?P<f>\|\||\?\?|\bor\b)
       |(?P<b>\[\d*+\])
       |(?P<n>\$\{\w++\}|\$?\w++(?:[.-]\w++)*+)
       |(?P<o>[=!<]==?|::|://|\\.)
       |(?P<a>[+.]=)
       |(?P<e>[:?]?=>?)
       |(?P<p>\+|(?<=\s)\.(?=\s))
       |(?P<l>\n)
       |\S""",
    re.VERBOSE,
)
_TARGET = re.compile(
    r"""(?:\A|(?<=l))(n):&?n(?:\[n\])?e(?=[s(])  # name: type = "value"
       |(?:\A|(?<=l))(?P<several>n(?:,n)++)e(?=[ns](?:,[ns])++(?:l|\Z))  # one, two = "1", "2"
       |([ns])[\]b]?[ea:]                     # name = value, "name": value, map["name"] = value
       |d(n)(?=[ns])                          # define NAME value, --name value
       |\((s),(?=s)                           # put("name", "value")
       |(n)(?=\([ns]\))                       # setName(value)
       |<(n)>                                 # <name>value</name>""",
    re.VERBOSE,
)
_EXPRESSION = re.compile(
    r"\(l*[ns](?:l*pl*[ns]|l*s)*+l*\)|[ns](?:l?pl?[ns]|(?<=s)s)*+(?![(\[b])"
)
# Matches the lookup preceding a default value: env.NAME || "value", getenv("NAME", "value").
_BEFORE_DEFAULT = re.compile(r"(?:n(?:\(s\)|\[s\])?f)++|(?P<call>n\(s,)(?=[ns]\))")
_LOOKUPS = ("get", "env", "getProperty", "getOrDefault", "fetch")
_SHELL_DEFAULT = re.compile(r"\"?\$\{\w++(?::?[-=]|:(?![?+]))([^\s${}]++)\}")
_BLOCK_HEAD = re.compile(r"[|>][+-]?[ \t\r]*+\n(?=( ++)\S)")
_BLOCK_LINES = re.compile(r"( ++)(.*+(?:\n\1.*+)*+)")
URL_PASSWORD = r"://[^\s:/@]*:([^\s/@]+)@"
_BARE_VALUE = re.compile(r"[^\s\"'`,;<(\[{|>&][^\s\"'`,;<()\[\]{}&]*+(?![(\[])")
_INTERPOLATION = re.compile(r"\$\{(\w+)\}|\$(\w+)|\{(\w+)\}")
# Cap values so repeated concatenation cannot exhaust memory; this is enough to classify a value.
_VALUE_CHARACTERS = 512


@dataclass(frozen=True, eq=False)
class Constant:
    """A literal at ``span`` in the text, or a concatenation of the constants in ``parts``."""

    value: str
    span: tuple[int, int] | None = None
    parts: tuple["Constant", ...] = ()
    quoted: bool = True


def extract_assigned_constants(text: str) -> list[tuple[str, Constant]]:
    """Return a (name, constant) pair for each assignment, with variable references resolved.

    A reference resolves to the most recent assignment. A forward reference, such as in a function
    defined above the constants, resolves to the final assignment, collected in a first pass.
    """
    tokens = list(_TOKEN.finditer(text))
    kinds = "".join(token.lastgroup or token[0] for token in tokens)
    symbols: dict[str, Constant] = {}
    list(_parse_assignments(text, tokens, kinds, symbols))
    url_passwords = [
        ("password", _parse_literal(match)) for match in re.finditer(URL_PASSWORD, text)
    ]
    return [*_parse_assignments(text, tokens, kinds, symbols), *url_passwords]


def _parse_assignments(
    text: str, tokens: list[re.Match], kinds: str, symbols: dict[str, Constant]
) -> Iterator[tuple[str, Constant]]:
    bare_end = 0
    for name, value_idx, operator in _find_targets(tokens, kinds):
        if tokens[value_idx].start() < bare_end:
            continue
        parts = _parse_embedded_value(text, tokens[value_idx]) or _parse_expression(
            tokens, kinds, value_idx, symbols
        )
        if not parts and (bare := _BARE_VALUE.match(text, tokens[value_idx].start())):
            parts, bare_end = [Constant(bare[0], bare.span(), quoted=False)], bare.end()
        if operator == "a" and name in symbols:
            parts.insert(0, symbols[name])
        if parts:
            value = "".join(part.value[:_VALUE_CHARACTERS] for part in parts)[
                :_VALUE_CHARACTERS
            ]
            symbols[name] = Constant(
                value, None, tuple(parts), all(part.quoted for part in parts)
            )
            yield name, symbols[name]
        elif operator == "e":
            symbols.pop(name, None)


def _find_targets(tokens: list[re.Match], kinds: str) -> Iterator[tuple[str, int, str]]:
    """Yield (target name, index of the first value token, operator kind) for each assignment.

    In a record like ``name: DB_PASSWORD, value: ...``, the first field gives the second its name.
    """
    key = None
    for target in _TARGET.finditer(kinds):
        name_idx = target.start(target.lastindex)
        value_idx = target.end()
        operator = target[0][-1]
        name = _parse_name(tokens[name_idx])
        is_non_setter_call = target[0] == "n" and not name.rpartition(".")[
            2
        ].startswith(("set", "with"))
        if value_idx == len(tokens) or is_non_setter_call:
            continue
        if target["several"]:
            for offset in range(0, len(target["several"]), 2):
                if offset and not kinds.startswith(
                    (",n", ",s"), value_idx + offset - 1
                ):
                    break
                yield _parse_name(
                    tokens[name_idx + offset]
                ), value_idx + offset, operator
        elif name == "string" and kinds.endswith("n", 0, name_idx):
            yield _parse_name(tokens[name_idx - 1]), value_idx, operator
        else:
            yield key if key and name.lower() == "value" else name, value_idx, operator
        key = (
            _parse_name(tokens[value_idx]) if name.lower() in ("name", "key") else None
        )


def _parse_embedded_value(text: str, first_token: re.Match) -> list[Constant]:
    """Parse the default in ``${NAME:-value}`` or the body of a YAML block scalar."""
    if default := _SHELL_DEFAULT.match(text, first_token.start()):
        return [_parse_literal(default)]
    if header := _BLOCK_HEAD.match(text, first_token.start()):
        line = text[text.rfind("\n", 0, header.start()) + 1 : header.start()]
        if len(header[1]) > len(line) - len(line.lstrip()):
            return [_parse_literal(_BLOCK_LINES.match(text, header.end()))]
    return []


def _parse_expression(
    tokens: list[re.Match], kinds: str, start: int, symbols: dict[str, Constant]
) -> list[Constant]:
    """Parse the concatenated constants at token ``start``. Unresolved lookups use their default."""
    lookup = _BEFORE_DEFAULT.match(kinds, start)
    name = _parse_name(tokens[start])
    if lookup and (name.endswith(_LOOKUPS) if lookup["call"] else name not in symbols):
        start = lookup.end()
    expression = _EXPRESSION.match(kinds, start)
    operands = tokens[start : expression.end()] if expression else []
    return [part for operand in operands for part in _evaluate_token(operand, symbols)]


def _parse_literal(match: re.Match) -> Constant:
    return Constant(
        match[match.lastindex][:_VALUE_CHARACTERS], match.span(match.lastindex)
    )


def _parse_name(token: re.Match) -> str:
    return token["body"] if token["s"] else token[0].strip("${}")


def _evaluate_token(
    token: re.Match, symbols: dict[str, Constant]
) -> Iterator[Constant]:
    """Yield the constants a token evaluates to, interpolating known variables in strings."""
    if token["n"] and _parse_name(token) in symbols:
        yield symbols[_parse_name(token)]
    if not token["s"]:
        return
    text, (start, end) = token.string, token.span("body")
    for reference in _INTERPOLATION.finditer(text, start, end):
        if constant := symbols.get(reference[reference.lastindex]):
            yield Constant(text[start : reference.start()], (start, reference.start()))
            yield constant
            start = reference.end()
    yield Constant(text[start:end], (start, end))
