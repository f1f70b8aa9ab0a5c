"""A small, sandboxed language for chat templates, compiled to Python closures.

::

    {{ expression }}                                       outputs a value
    {% for m in messages %} ... {% endfor %}               renders each turn; must appear once, at the top level
    {% if e %} ... {% elif e %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}               marks the text that the model is trained to generate
    {# comment #}                                          a dash inside any tag's braces trims whitespace on that side

Expressions support strings, integers, ``true`` and ``false``, the template's constants, ``m.role``, ``m.text``,
``loop.index0``, ``loop.first`` and ``loop.last``; ``+``, ``-``, ``%``, comparisons, ``in``, ``and``, ``or``, ``not``
and ``a if test else b``; and the functions ``trim``, ``upper``, ``lower`` and ``length``. Anything else is rejected at
parse time. Nothing is ever passed to ``eval``, and templates cannot access attributes of Python objects.

Compilation has three steps: ``parse`` (syntax tree), ``fold`` (constant folding) and ``build_renderer`` (closure).
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any


class TemplateError(ValueError):
    """Raised when a template is malformed or uses unsupported syntax."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Variable:
    """A field of the current turn."""

    name: str


@dataclass(frozen=True)
class Call:
    function: Callable
    arguments: tuple["Node", ...]


@dataclass(frozen=True)
class Conditional:
    test: "Node"
    then: "Node"
    otherwise: "Node"


@dataclass(frozen=True)
class Block:
    parts: tuple["Node", ...]


@dataclass(frozen=True)
class Generation:
    body: "Node"


@dataclass(frozen=True)
class Conversation:
    """The root node, holding the content before, inside and after the message loop."""

    opening: "Node"
    turn: "Node"
    closing: "Node"


Node = Constant | Variable | Call | Conditional | Block | Generation


@dataclass
class RenderOutput:
    """Rendered text and the spans inside generation markers, as code point offsets."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)


# Renders consecutive (role, text) turns, given the first turn's index and the conversation's total turn count.
Renderer = Callable[[Sequence[tuple[str, str]], int, int], RenderOutput]

_TAG_PATTERN = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)
_LOOP_FIELDS = {f"loop.{name}": Variable(name) for name in ("index0", "first", "last")}
_FUNCTIONS = {"trim": str.strip, "upper": str.upper, "lower": str.lower, "length": len}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda left, right: operator.index(left) % right,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda left, right: left in right,
    ast.NotIn: lambda left, right: left not in right,
}


def compile_template(
    source: str, constants: Mapping[str, str | int | bool] | None = None
) -> Renderer:
    return build_renderer(fold(parse(source, constants)))


def parse(
    source: str, constants: Mapping[str, str | int | bool] | None = None
) -> Conversation:
    """Parse a template into a syntax tree. Names are resolved here, so an unknown one fails before any job runs."""
    scope = {
        name: Constant(value)
        for name, value in {"true": True, "false": False, **(constants or {})}.items()
    }
    tokens = _tokenize(source)
    opening, _, header = _parse_block(tokens, scope, until=("for",))
    if not (loop_match := re.fullmatch(r"(\w+)\s+in\s+messages", header)):
        raise TemplateError(f"Expected 'for NAME in messages', found 'for {header}'")
    message_fields = {
        f"{loop_match[1]}.{name}": Variable(name) for name in ("role", "text")
    }
    turn, _, _ = _parse_block(
        tokens, scope | message_fields | _LOOP_FIELDS, until=("endfor",)
    )
    return Conversation(
        opening, turn, _parse_block(tokens, scope, until=("the end",))[0]
    )


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield (kind, content) tokens. The kind of a statement is its keyword."""
    parts = ["", *_TAG_PATTERN.split(source), ""]
    for prev_tag, text, tag in zip(parts[::2], parts[1::2], parts[2::2]):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag isn't closed: {text!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        yield "plain text", text.rstrip() if tag[2:3] == "-" else text
        content = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if tag.startswith("{{"):
            yield "an expression", content
        elif tag.startswith("{%"):
            yield re.fullmatch(r"(\w*)\s*(.*)", content, re.DOTALL).groups()
    yield "the end", ""


def _parse_block(
    tokens: Iterator[tuple[str, str]], scope: Mapping[str, Node], until: Sequence[str]
) -> tuple[Node, str, str]:
    """Parse up to the first token whose kind is in ``until``, and return the block and that token's kind and content."""
    parts = []
    while (token := next(tokens))[0] not in until:
        match token:
            case "plain text", text:
                parts.append(Constant(text))
            case "an expression", source:
                parts.append(_parse_expression(source, scope))
            case "if", test:
                parts.append(_parse_conditional(test, tokens, scope))
            case "generation", "":
                parts.append(
                    Generation(_parse_block(tokens, scope, until=("endgeneration",))[0])
                )
            case kind, _:
                raise TemplateError(f"Expected {' or '.join(until)}, found {kind!r}")
    return Block(tuple(parts)), *token


def _parse_conditional(
    test: str, tokens: Iterator[tuple[str, str]], scope: Mapping[str, Node]
) -> Conditional:
    then, keyword, next_test = _parse_block(
        tokens, scope, until=("elif", "else", "endif")
    )
    if keyword == "elif":
        otherwise = _parse_conditional(next_test, tokens, scope)
    else:
        otherwise = (
            _parse_block(tokens, scope, until=("endif",))[0]
            if keyword == "else"
            else Constant("")
        )
    return Conditional(_parse_expression(test, scope), then, otherwise)


def _parse_expression(source: str, scope: Mapping[str, Node]) -> Node:
    """Parse an expression with Python's parser, converting only the allowlisted subset of its syntax to nodes."""

    def to_node(expr: ast.expr) -> Node:
        match expr:
            case ast.Constant(str() | int() as value):
                return Constant(value)
            case ast.Name() | ast.Attribute() if ast.unparse(expr) in scope:
                return scope[ast.unparse(expr)]
            case ast.Tuple(items) | ast.List(items):
                return Call(lambda *values: values, tuple(map(to_node, items)))
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in _OPERATORS
            ):
                return Call(_OPERATORS[type(op)], (to_node(left), to_node(right)))
            case ast.UnaryOp(ast.Not(), operand):
                return Call(operator.not_, (to_node(operand),))
            case ast.BoolOp(_, [operand]):
                return to_node(operand)
            case ast.BoolOp(op, [head, *tail]):
                first = to_node(head)
                rest = to_node(ast.BoolOp(op, tail))
                return (
                    Conditional(first, rest, first)
                    if isinstance(op, ast.And)
                    else Conditional(first, first, rest)
                )
            case ast.IfExp(test, then, otherwise):
                return Conditional(to_node(test), to_node(then), to_node(otherwise))
            case ast.Call(ast.Name(name), [argument], []) if name in _FUNCTIONS:
                return Call(_FUNCTIONS[name], (to_node(argument),))
        raise TemplateError(f"Not allowed here: {ast.unparse(expr)}")

    try:
        return to_node(ast.parse(source, mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"Not an expression: {source!r}") from error


def fold(node: Node | Conversation) -> Node | Conversation:
    """Fold constant expressions, eliminate dead branches and merge adjacent text."""
    match node:
        case Conversation(opening, turn, closing):
            return Conversation(fold(opening), fold(turn), fold(closing))
        case Generation(body):
            return Generation(fold(body))
        case Conditional(test, then, otherwise):
            if isinstance(test := fold(test), Constant):
                return fold(then if test.value else otherwise)
            return Conditional(test, fold(then), fold(otherwise))
        case Call(function, arguments):
            arguments = tuple(map(fold, arguments))
            if not all(isinstance(argument, Constant) for argument in arguments):
                return Call(function, arguments)
            try:
                return Constant(function(*(argument.value for argument in arguments)))
            except (TypeError, ZeroDivisionError) as error:
                raise TemplateError(str(error)) from error
        case Block(parts):
            merged = []
            for folded in map(fold, parts):
                for part in folded.parts if isinstance(folded, Block) else (folded,):
                    if (
                        isinstance(part, Constant)
                        and merged
                        and isinstance(merged[-1], Constant)
                    ):
                        merged[-1] = Constant(f"{merged[-1].value}{part.value}")
                    elif part != Constant(""):
                        merged.append(part)
            return merged[0] if len(merged) == 1 else Block(tuple(merged))
    return node


def build_renderer(tree: Conversation) -> Renderer:
    """Return a closure that renders any slice of turns, so a long conversation can be rendered in chunks and joined."""
    write_opening = _build_writer(tree.opening)
    write_turn = _build_writer(tree.turn)
    write_closing = _build_writer(tree.closing)

    def render(
        turns: Sequence[tuple[str, str]], start_index: int, total_turns: int
    ) -> RenderOutput:
        output = RenderOutput()
        if start_index == 0:
            write_opening({}, output)
        for i, (role, text) in enumerate(turns, start_index):
            write_turn(
                {
                    "role": role,
                    "text": text,
                    "index0": i,
                    "first": i == 0,
                    "last": i == total_turns - 1,
                },
                output,
            )
        if start_index + len(turns) == total_turns:
            write_closing({}, output)
        return output

    return render


def _build_evaluator(node: Node) -> Callable[[dict], Any]:
    match node:
        case Constant(value):
            return lambda turn: value
        case Variable(name):
            return operator.itemgetter(name)
        case Call(function, arguments):
            evaluators = [_build_evaluator(argument) for argument in arguments]
            return lambda turn: function(*[evaluate(turn) for evaluate in evaluators])
    test = _build_evaluator(node.test)
    then = _build_evaluator(node.then)
    otherwise = _build_evaluator(node.otherwise)
    return lambda turn: then(turn) if test(turn) else otherwise(turn)


def _build_writer(
    node: Node, marked: bool = False
) -> Callable[[dict, RenderOutput], None]:
    """Build the writer for ``node``. ``marked`` is true inside a generation marker, where nested markers add no span."""
    match node:
        case Block(parts):
            writers = [_build_writer(part, marked) for part in parts]

            def write(turn: dict, output: RenderOutput) -> None:
                for writer in writers:
                    writer(turn, output)

        case Conditional(test, then, otherwise):
            predicate = _build_evaluator(test)
            write_then = _build_writer(then, marked)
            write_else = _build_writer(otherwise, marked)

            def write(turn: dict, output: RenderOutput) -> None:
                (write_then if predicate(turn) else write_else)(turn, output)

        case Generation(body):
            write_body = _build_writer(body, marked=True)

            def write(turn: dict, output: RenderOutput) -> None:
                start = output.length
                write_body(turn, output)
                if not marked:
                    output.spans.append((start, output.length))

        case _:
            evaluate = _build_evaluator(node)

            def write(turn: dict, output: RenderOutput) -> None:
                output.parts.append(text := str(evaluate(turn)))
                output.length += len(text)

    return write
