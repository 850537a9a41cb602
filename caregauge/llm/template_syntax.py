"""Parser for chat templates, supporting a small subset of the Jinja syntax used by published templates.

    {{ expression }}    {# comment #}    {% set name = expression %}    {% generation %} ... {% endgeneration %}
    {% for name in expression %} ... {% endfor %}    {% if ... %} ... {% elif ... %} ... {% else %} ... {% endif %}

A ``-`` just inside a tag strips the adjacent whitespace outside it. The language is sandboxed by design: an expression
can index lists and mappings and apply the operators and filters below, but cannot access Python
attributes or call functions. A ``Budget`` limits how much computation it can perform.
"""

import ast
import operator
import re
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote


class TemplateError(ValueError):
    """Raised when a template cannot be parsed or violates the sandbox restrictions."""


class Budget:
    """Tracks how many more characters a template may produce. Each evaluation step also has a fixed cost."""

    STEP = 8

    def __init__(self, max_chars: int):
        self._left = max_chars

    def spend(self, num_chars: int = 0) -> None:
        self._left -= num_chars + self.STEP
        if self._left < 0:
            raise TemplateError(
                "the template makes far more text, or takes far more steps, than its input explains"
            )

    def apply(self, function: Callable, arguments: Sequence) -> object:
        """Apply an operator or filter, charging the budget for its input size.

        Only ``replace`` can produce far more than it reads, so its output is also charged up front.
        """
        self.spend(
            sum(map(_size, arguments))
            if function is not item_of
            else _size(arguments[1])
        )
        try:
            if function is FILTERS["replace"]:
                text, old, new, *_ = arguments
                self.spend(as_text(text).count(old) * len(new))
            return function(*arguments)
        except (TypeError, ValueError, LookupError, ArithmeticError) as error:
            raise TemplateError(f"an expression fails: {error}") from error


def _size(value: object) -> int:
    if isinstance(value, str):
        return len(value)
    children = (
        value.values()
        if isinstance(value, dict)
        else value if isinstance(value, (tuple, list)) else ()
    )
    return 1 + sum(map(_size, children))


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    function: Callable
    arguments: tuple["Expression", ...]


@dataclass(frozen=True)
class Conditional:
    test: "Expression"
    then: "Expression"
    otherwise: "Expression"


@dataclass(frozen=True)
class Output:
    value: "Expression"


@dataclass(frozen=True)
class Assign:
    name: str
    value: "Expression"


@dataclass(frozen=True)
class If:
    test: "Expression"
    then: "Block"
    otherwise: "Block"


@dataclass(frozen=True)
class For:
    name: str
    items: "Expression"
    body: "Block"


@dataclass(frozen=True)
class Generation:
    body: "Block"


type Expression = Constant | Name | Apply | Conditional
type Block = tuple[Output | Assign | If | For | Generation, ...]


def escape_control(text: str, opener: str = "<|") -> str:
    """Escape control tokens by inserting a backslash into each ``opener``, including already escaped ones."""
    return re.sub(
        rf"({re.escape(opener[0])})(?=\\*{re.escape(opener[1:])})", r"\1\\", text
    )


def unescape_control(text: str, opener: str = "<|") -> str:
    return re.sub(
        rf"({re.escape(opener[0])})\\(?=\\*{re.escape(opener[1:])})", r"\1", text
    )


def as_text(value: object) -> str:
    return "" if value is None else str(value)


def _make_text_filter(function: Callable[..., str]) -> Callable[..., str]:
    return lambda value, *arguments: function(as_text(value), *arguments)


def item_of(container: object, key: object) -> object:
    """Return ``container[key]``, or ``None`` if there is no such item."""
    if isinstance(container, Mapping):
        return container.get(key)
    if (
        isinstance(container, (str, tuple, list))
        and isinstance(key, int)
        and -len(container) <= key < len(container)
    ):
        return container[key]
    return None


def slice_of(items: Sequence, start: int | None, end: int | None) -> Sequence:
    return items[start:end]


FILTERS = {
    "escape_control": _make_text_filter(escape_control),
    "urlencode": _make_text_filter(partial(quote, safe="")),
    "trim": _make_text_filter(str.strip),
    "lower": _make_text_filter(str.lower),
    "upper": _make_text_filter(str.upper),
    "capitalize": _make_text_filter(str.capitalize),
    "replace": _make_text_filter(str.replace),
    "length": len,
    "default": lambda value, fallback: fallback if value is None else value,
}
_TESTS = {
    "defined": lambda value: value is not None,
    "none": lambda value: value is None,
    "string": lambda value: isinstance(value, str),
}
# Ordered from lowest to highest precedence.
_OPERATORS = (
    {
        "==": operator.eq,
        "!=": operator.ne,
        "<": operator.lt,
        "<=": operator.le,
        ">": operator.gt,
        ">=": operator.ge,
        "in": lambda item, items: item in items,
        "not in": lambda item, items: item not in items,
    },
    {"+": operator.add, "-": operator.sub},
    {"~": lambda left, right: as_text(left) + as_text(right)},
    {"%": lambda number, divisor: operator.index(number) % divisor},
)
_LITERALS = {"true": True, "false": False, "none": None}
_STRING = r"""'(?:[^'\\\n]|\\.)*'|"(?:[^"\\\n]|\\.)*\""""
_TOKEN = re.compile(rf"{_STRING}|not in\b|\w+|[=!<>]=|\S")
_TAG = re.compile(
    rf"\{{#.*?#\}}|\{{\{{(?:{_STRING}|[^'\"])*?\}}\}}|\{{%(?:{_STRING}|[^'\"])*?%\}}",
    re.DOTALL,
)


def _tokens(source: str) -> Iterator[str | Constant]:
    """Yield tag delimiters and the tokens inside tags as strings, and the text between tags as constants."""
    tags = ["", *_TAG.findall(source), ""]
    for prev_tag, text, next_tag in zip(tags, _TAG.split(source), tags[1:]):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        yield Constant(text.rstrip() if next_tag[2:3] == "-" else text)
        if next_tag[:2] in ("{{", "{%"):
            yield from (
                next_tag[:2],
                *_TOKEN.findall(next_tag[2:-2].removeprefix("-").removesuffix("-")),
                next_tag[-2:],
            )


class _Parser:
    def __init__(self, source: str):
        self._tokens = deque([*_tokens(source), "{%", "the end", "%}"])

    def _accept(self, *expected: str) -> str | None:
        return self._tokens.popleft() if self._tokens[0] in expected else None

    def _closed[T](self, value: T, delimiter: str) -> T:
        if not self._accept(delimiter):
            raise TemplateError(f"expected {delimiter!r}, found {self._tokens[0]!r}")
        return value

    def _name(self) -> str:
        if not re.fullmatch(r"[A-Za-z]\w*", token := self._tokens.popleft()):
            raise TemplateError(f"expected a name, found {token!r}")
        return token

    def block(self, *end_tokens: str) -> tuple[Block, str]:
        """Parse until a tag starts with one of ``end_tokens``. Return the statements and the matched token."""
        statements = []
        while True:
            if isinstance(token := self._tokens.popleft(), Constant):
                statements.append(Output(token))
            elif token == "{{":
                statements.append(Output(self._closed(self._expression(), "}}")))
            elif end_token := self._accept(*end_tokens):
                return tuple(statements), end_token
            else:
                statements.append(
                    self._closed(
                        self._statement(self._tokens.popleft(), end_tokens), "%}"
                    )
                )

    def _body(self, end_token: str) -> Block:
        self._closed(None, "%}")
        return self.block(end_token)[0]

    def _statement(
        self, keyword: str, end_tokens: tuple[str, ...]
    ) -> Assign | If | For | Generation:
        match keyword:
            case "set":
                return Assign(self._closed(self._name(), "="), self._expression())
            case "for":
                return For(
                    self._closed(self._name(), "in"),
                    self._expression(),
                    self._body("endfor"),
                )
            case "generation":
                return Generation(self._body("endgeneration"))
            case "if":
                test = self._closed(self._expression(), "%}")
                then_block, end_token = self.block("elif", "else", "endif")
                if end_token == "elif":
                    return If(test, then_block, (self._statement("if", end_tokens),))
                return If(
                    test, then_block, self._body("endif") if end_token == "else" else ()
                )
        raise TemplateError(
            f"expected a statement or {end_tokens[-1]!r}, found {keyword!r}"
        )

    def _expression(self) -> Expression:
        value = self._either()
        if self._accept("if"):
            return Conditional(
                self._either(),
                value,
                self._expression() if self._accept("else") else Constant(None),
            )
        return value

    def _either(self) -> Expression:
        value = self._both()
        return (
            Conditional(value, value, self._either()) if self._accept("or") else value
        )

    def _both(self) -> Expression:
        value = self._negation()
        return Conditional(value, self._both(), value) if self._accept("and") else value

    def _negation(self) -> Expression:
        return (
            Apply(operator.not_, (self._negation(),))
            if self._accept("not")
            else self._operation(0)
        )

    def _operation(self, precedence: int) -> Expression:
        if precedence == len(_OPERATORS):
            return self._with_suffixes(self._atom())
        value = self._operation(precedence + 1)
        while symbol := self._accept(*_OPERATORS[precedence]):
            value = Apply(
                _OPERATORS[precedence][symbol], (value, self._operation(precedence + 1))
            )
        return value

    def _with_suffixes(self, value: Expression) -> Expression:
        while symbol := self._accept(".", "[", "|"):
            if symbol == ".":
                value = Apply(item_of, (value, Constant(self._name())))
            elif symbol == "[":
                value = self._closed(self._subscripted(value), "]")
            elif (name := self._name()) in FILTERS:
                value = Apply(
                    FILTERS[name],
                    (value, *(self._listed(")") if self._accept("(") else ())),
                )
            else:
                raise TemplateError(f"there is no filter {name!r}")
        return self._tested(value) if self._accept("is") else value

    def _subscripted(self, value: Expression) -> Expression:
        start = Constant(None) if self._tokens[0] == ":" else self._expression()
        if not self._accept(":"):
            return Apply(item_of, (value, start))
        return Apply(
            slice_of,
            (
                value,
                start,
                Constant(None) if self._tokens[0] == "]" else self._expression(),
            ),
        )

    def _tested(self, value: Expression) -> Expression:
        negated = bool(self._accept("not"))
        if (name := self._name()) not in _TESTS:
            raise TemplateError(f"there is no test {name!r}")
        return Apply(operator.ne, (Apply(_TESTS[name], (value,)), Constant(negated)))

    def _listed(self, end_token: str) -> tuple[Expression, ...]:
        if self._accept(end_token):
            return ()
        value = self._expression()
        return (
            (value, *self._listed(end_token))
            if self._accept(",")
            else self._closed((value,), end_token)
        )

    def _atom(self) -> Expression:
        if self._accept("("):
            return self._closed(self._expression(), ")")
        if self._accept("["):
            return Apply(lambda *items: items, self._listed("]"))
        if self._accept("-"):
            return Apply(operator.neg, (self._atom(),))
        if re.fullmatch(f"{_STRING}|0|[1-9][0-9]*", self._tokens[0]):
            return Constant(ast.literal_eval(self._tokens.popleft()))
        name = self._name()
        return Constant(_LITERALS[name]) if name in _LITERALS else Name(name)


def parse(source: str) -> Block:
    return _Parser(source).block("the end")[0]
