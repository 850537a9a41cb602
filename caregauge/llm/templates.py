"""Chat template compiler: constant-fold the AST once, then compile it into nested closures."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, fields, is_dataclass

from caregauge.llm.template_syntax import (
    Apply,
    Assign,
    Block,
    Budget,
    Conditional,
    Constant,
    Expression,
    For,
    Generation,
    If,
    Name,
    Output,
    TemplateError,
    as_text,
    item_of,
    parse,
    slice_of,
)

type Scope = dict[str, object]
type Message = Mapping[str, str]
# Work budget in characters: a base allowance, a per-message allowance and a multiple of the input length.
FREE_CHARACTERS = 1 << 20
CHARACTERS_PER_MESSAGE = 1 << 14
TIMES_THE_INPUT = 64
# Reserved scope keys for the budget, first message and message count. Templates cannot use these names.
_BUDGET = "_budget"
_OPENER = "_opener"
_TOTAL = "_total"
_MESSAGES_USAGE_ERROR = "beside messages[0] and messages | length, only one outermost loop may use the messages"


@dataclass(frozen=True)
class _MessagesPlaceholder:
    """Placeholder for ``messages[skipped:]``, so no executor has to hold a whole conversation in memory."""

    skipped: int = 0

    def __bool__(self):
        raise TemplateError(_MESSAGES_USAGE_ERROR)

    __str__ = __bool__


class RenderBuffer:
    """Accumulates rendered text and the code point spans written by generation blocks."""

    def __init__(self):
        self._parts, self.length = [], 0
        self.generated: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self._parts.append(text)
        self.length += len(text)

    @property
    def text(self) -> str:
        return "".join(self._parts)


def _walk_nodes(tree: object) -> Iterator[object]:
    if isinstance(tree, tuple):
        for node in tree:
            yield from _walk_nodes(node)
    elif is_dataclass(tree):
        yield tree
        yield from _walk_nodes(
            tuple(getattr(tree, field.name) for field in fields(tree))
        )


def _rewrite_messages_operation(
    function: Callable, arguments: tuple[Expression, ...]
) -> Expression:
    """Rewrite an operation on ``messages`` to use only values available to every chunk of a conversation."""
    match arguments:
        case Constant(_MessagesPlaceholder(0)), Constant(0) if function is item_of:
            return Name(_OPENER)
        case (Constant(_MessagesPlaceholder(0)),) if function is len:
            return Name(_TOTAL)
        case (
            Constant(_MessagesPlaceholder(0)),
            Constant(int(start)),
            Constant(None),
        ) if (
            function is slice_of and start >= 0
        ):
            return Constant(_MessagesPlaceholder(start))
    raise TemplateError(_MESSAGES_USAGE_ERROR)


def _is_messages(node: object) -> bool:
    return isinstance(node, Constant) and isinstance(node.value, _MessagesPlaceholder)


def _fold_expression(expression: Expression, constants: Scope) -> Expression:
    constants[_BUDGET].spend()
    match expression:
        case Name(name) if name in constants:
            return Constant(constants[name])
        case Apply(function, arguments):
            arguments = tuple(
                _fold_expression(argument, constants) for argument in arguments
            )
            if any(map(_is_messages, arguments)):
                return _rewrite_messages_operation(function, arguments)
            if not all(isinstance(argument, Constant) for argument in arguments):
                return Apply(function, arguments)
            return Constant(
                constants[_BUDGET].apply(
                    function, [argument.value for argument in arguments]
                )
            )
        case Conditional(test, then, otherwise):
            if isinstance(test := _fold_expression(test, constants), Constant):
                return _fold_expression(then if test.value else otherwise, constants)
            return Conditional(
                test,
                _fold_expression(then, constants),
                _fold_expression(otherwise, constants),
            )
    return expression


def _fold_statements(
    block: Block, constants: Scope
) -> Iterator[Output | Assign | If | For | Generation]:
    for statement in block:
        match statement:
            case Output(value):
                yield Output(_fold_expression(value, constants))
            case Assign(name, value):
                yield Assign(name, value := _fold_expression(value, constants))
                constants.pop(name, None)
                if isinstance(value, Constant):
                    constants[name] = value.value
            case If(test, then, otherwise):
                if isinstance(test := _fold_expression(test, constants), Constant):
                    yield from _fold_statements(
                        then if test.value else otherwise, constants
                    )
                    continue
                yield If(
                    test,
                    fold_constants(then, dict(constants)),
                    fold_constants(otherwise, dict(constants)),
                )
                for name in [
                    node.name
                    for node in _walk_nodes(statement)
                    if isinstance(node, Assign)
                ]:
                    constants.pop(name, None)
            case For(name, items, body):
                body_constants = {
                    key: value
                    for key, value in constants.items()
                    if key not in (name, "loop")
                }
                yield For(
                    name,
                    _fold_expression(items, constants),
                    fold_constants(body, body_constants),
                )
            case Generation(body):
                yield Generation(fold_constants(body, constants))


def fold_constants(block: Block, constants: Scope) -> Block:
    """Evaluate expressions over literals and ``constants``, remove dead branches and merge adjacent text output."""
    folded, text = [], ""
    for statement in (*_fold_statements(block, constants), None):
        match statement:
            case Output(Constant(value)):
                text += constants[_BUDGET].apply(as_text, [value])
            case _:
                folded += [Output(Constant(text)), statement] if text else [statement]
                text = ""
    return tuple(folded[:-1])


def _compile_expression(expression: Expression) -> Callable[[Scope], object]:
    match expression:
        case Constant(value):
            return lambda scope: value
        case Name(name):
            return lambda scope: scope.get(name)
        case Apply(function, arguments):
            arguments = [_compile_expression(argument) for argument in arguments]
            return lambda scope: scope[_BUDGET].apply(
                function, [argument(scope) for argument in arguments]
            )
        case Conditional(test, then, otherwise):
            test, then, otherwise = map(_compile_expression, (test, then, otherwise))
            return lambda scope: then(scope) if test(scope) else otherwise(scope)


def _compile_loop(
    loop: For,
) -> Callable[[Scope, RenderBuffer, Sequence, int, int], None]:
    """Compile a loop to run over a slice of its items. Each iteration has its own scope, so slices are independent."""
    body, name = _compile_block(loop.body), loop.name

    def run(
        scope: Scope, output: RenderBuffer, items: Sequence, start: int, total: int
    ) -> None:
        for index, item in enumerate(items, start):
            loop_context = {
                "index0": index,
                "index": index + 1,
                "first": index == 0,
                "last": index == total - 1,
                "length": total,
            }
            scope[_BUDGET].spend()
            body(scope | {name: item, "loop": loop_context}, output)

    return run


def _compile_statement(
    statement: Output | Assign | If | For | Generation,
) -> Callable[[Scope, RenderBuffer], object]:
    match statement:
        case Output(value):
            value = _compile_expression(value)
            return lambda scope, output: output.write(
                scope[_BUDGET].apply(as_text, [value(scope)])
            )
        case Assign(name, value):
            value = _compile_expression(value)
            return lambda scope, output: scope.update({name: value(scope)})
        case If(test, then, otherwise):
            test = _compile_expression(test)
            then = _compile_block(then)
            otherwise = _compile_block(otherwise)
            return lambda scope, output: (then if test(scope) else otherwise)(
                scope, output
            )
        case For(_, items, _):
            items = _compile_expression(
                Apply(lambda value: tuple(value or ()), (items,))
            )
            run = _compile_loop(statement)
            return lambda scope, output: run(
                scope, output, values := items(scope), 0, len(values)
            )
        case Generation(body):
            body = _compile_block(body)

            def render_generation(scope: Scope, output: RenderBuffer) -> None:
                start = output.length
                span_index = len(output.generated)
                body(scope, output)
                output.generated[span_index:] = [(start, output.length)]

            return render_generation


def _compile_block(block: Block) -> Callable[[Scope, RenderBuffer], None]:
    steps = [_compile_statement(statement) for statement in block]

    def render(scope: Scope, output: RenderBuffer) -> None:
        for step in steps:
            step(scope, output)

    return render


def _find_message_loop_index(tree: Block) -> int:
    """Return the index of the top-level statement that loops over ``messages`` or an alias of it."""
    nodes = list(_walk_nodes(tree))
    aliases = [
        node.name
        for node in nodes
        if isinstance(node, Assign) and _is_messages(node.value)
    ]

    def references_messages(node: object) -> bool:
        return _is_messages(node) or isinstance(node, Name) and node.name in aliases

    loop_indices = [
        i
        for i, node in enumerate(tree)
        if isinstance(node, For) and references_messages(node.items)
    ]
    if (
        len(loop_indices) != 1
        or sum(map(references_messages, nodes)) != len(aliases) + 1
    ):
        raise TemplateError(_MESSAGES_USAGE_ERROR)
    return loop_indices[0]


class ChatTemplate:
    """A compiled template (see ``template_syntax``), with ``constants`` such as special tokens folded into ``tree``.

    Exactly one top-level loop must iterate over ``messages`` or a suffix of it (e.g. ``messages[1:]``), directly or
    through an alias. Elsewhere, only ``messages[0]`` and ``messages | length`` are allowed. This lets a template
    special-case a system prompt while conversations of any length are still rendered in chunks across executors.

    Each message has a ``role`` and a ``content``, and ``loop`` has ``index``, ``index0``, ``first``, ``last`` and
    ``length``. Compiling or rendering raises ``TemplateError`` if an expression fails or the template exceeds its
    work budget, which scales with the size of the messages.
    """

    def __init__(self, source: str, **constants: object):
        scope = constants | {
            "messages": _MessagesPlaceholder(),
            _BUDGET: Budget(FREE_CHARACTERS),
        }
        try:
            self.tree = fold_constants(parse(source), scope)
            self._constants = constants
        except RecursionError:
            raise TemplateError("the template is nested too deeply") from None
        index = _find_message_loop_index(self.tree)
        self.needs_opener = Name(_OPENER) in _walk_nodes(self.tree)
        self._opening, self._closing = _compile_block(
            self.tree[:index]
        ), _compile_block(self.tree[index + 1 :])
        self._looped, self._loop = _compile_expression(
            self.tree[index].items
        ), _compile_loop(self.tree[index])

    def render(
        self,
        messages: Sequence[Message],
        start: int = 0,
        total: int | None = None,
        opener: Message | None = None,
    ) -> RenderBuffer:
        """Render a whole conversation, or the chunk at index ``start`` of a conversation with ``total`` messages.

        If ``needs_opener`` is true, later chunks must pass the conversation's first message as ``opener``.
        """
        if start and opener is None and self.needs_opener:
            raise ValueError(
                "this template needs the conversation's first message for each of its parts"
            )
        opener = opener if start else next(iter(messages), None)
        total = len(messages) if total is None else total
        input_chars = sum(
            len(as_text(value))
            for message in (*messages, opener or {})
            for value in message.values()
        )
        budget = Budget(
            FREE_CHARACTERS
            + CHARACTERS_PER_MESSAGE * len(messages)
            + TIMES_THE_INPUT * input_chars
        )
        scope = self._constants | {
            "messages": _MessagesPlaceholder(),
            _BUDGET: budget,
            _OPENER: opener,
            _TOTAL: total,
        }
        output = RenderBuffer()
        self._opening(scope, RenderBuffer() if start else output)
        if not isinstance(loop_items := self._looped(scope), _MessagesPlaceholder):
            raise TemplateError(
                "the outermost loop is given something other than the messages"
            )
        offset = max(loop_items.skipped - start, 0)
        self._loop(
            scope,
            output,
            messages[offset:],
            max(start - loop_items.skipped, 0),
            total - loop_items.skipped,
        )
        if start + len(messages) == total:
            self._closing(scope, output)
        return output
