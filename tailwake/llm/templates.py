"""A compiler for chat templates: parse into an AST, fold constants, and generate closures.

Templates support the following tags. A minus sign inside a tag's braces strips adjacent whitespace.

    {{ expression }}                                      {# a comment #}
    {% if test %} {% elif test %} {% else %} {% endif %}
    {% for message in messages %} {% endfor %}            exactly one, at the top level
    {% generation %} {% endgeneration %}                  text the model is trained to generate

Expressions support literals, ``+``, ``%``, comparisons, ``in``, ``and``, ``or``, ``not``,
``a if test else b``, ``trim()`` and ``length()``. They can reference the caller's constants and,
inside the loop, `TURN_VARIABLES`. All names are resolved at compile time and nothing is evaluated
as Python, so templates cannot access arbitrary objects and rendering time is linear in the
conversation length.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any, NamedTuple

TURN_VARIABLES = (
    "message.role",
    "message.text",
    "loop.index0",
    "loop.first",
    "loop.last",
)

_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)
_WHITESPACE_CONTROL = re.compile(r"\s*(\{[{%#])-|-([}%#]\})\s*")
_FUNCTIONS = {"trim": str.strip, "length": len}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Mod: lambda number, divisor: operator.index(number) % divisor,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, container: item in container,
    ast.NotIn: lambda item, container: item not in container,
}


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported construct."""


class Constant(NamedTuple):
    value: Any


class Variable(NamedTuple):
    name: str


class Call(NamedTuple):
    function: Callable
    arguments: tuple[Node, ...]


class Conditional(NamedTuple):
    test: Node
    then: Node
    otherwise: Node


class Block(NamedTuple):
    parts: tuple[Node, ...]


class Generation(NamedTuple):
    body: Node


Node = Constant | Variable | Call | Conditional | Block | Generation


@dataclass
class Output:
    """Rendered text and the ``(start, end)`` code point offsets of each generation block."""

    parts: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    length: int = 0

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


Writer = Callable[[Mapping[str, Any], Output], None]


class Template(NamedTuple):
    """Writers for the section before the loop, a single turn, and the section after the loop."""

    head: Writer
    turn: Writer
    tail: Writer


def compile_template(source: str, constants: Mapping[str, Any]) -> Template:
    return Template(*(_compile_writer(fold(part)) for part in parse(source, constants)))


def parse(source: str, constants: Mapping[str, Any]) -> tuple[Node, Node, Node]:
    """Parse a template into ASTs for the sections before, inside and after the message loop."""
    tokens = _tokenize(source)
    global_symbols = {name: Constant(value) for name, value in constants.items()}
    loop_symbols = global_symbols | {name: Variable(name) for name in TURN_VARIABLES}
    head, _ = _parse_block(tokens, global_symbols, "for message in messages")
    turn, _ = _parse_block(tokens, loop_symbols, "endfor")
    tail, _ = _parse_block(tokens, global_symbols, "end of template")
    return head, turn, tail


def fold(node: Node) -> Node:
    """Fold constant expressions and eliminate dead branches."""
    match node:
        case Call(function, arguments):
            arguments = tuple(map(fold, arguments))
            if not all(isinstance(argument, Constant) for argument in arguments):
                return Call(function, arguments)
            try:
                return Constant(function(*(argument.value for argument in arguments)))
            except (TypeError, ZeroDivisionError) as error:
                raise TemplateError(str(error)) from error
        case Conditional(test, then, otherwise):
            test = fold(test)
            if isinstance(test, Constant):
                return fold(then if test.value else otherwise)
            return Conditional(test, fold(then), fold(otherwise))
        case Block(parts):
            merged = []
            for part in map(fold, parts):
                for child in part.parts if isinstance(part, Block) else [part]:
                    if (
                        merged
                        and isinstance(merged[-1], Constant)
                        and isinstance(child, Constant)
                    ):
                        child = Constant(f"{merged.pop().value}{child.value}")
                    merged.append(child)
            return merged[0] if len(merged) == 1 else Block(tuple(merged))
        case Generation(body):
            return Generation(fold(body))
    return node


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield a ``(kind, content)`` pair for each text, output and statement token."""
    for index, token in enumerate(_TAG.split(_WHITESPACE_CONTROL.sub(r"\1\2", source))):
        if index % 2 == 0:
            if re.search(r"\{[{%#]", token):
                raise TemplateError(f"a tag is not closed in {token!r}")
            if token:
                yield "text", token
        elif token[1] != "#":
            yield "output" if token[1] == "{" else "statement", token[2:-2].strip()
    yield "statement", "end of template"


def _parse_block(
    tokens: Iterator[tuple[str, str]],
    symbols: Mapping[str, Node],
    end: str,
    marked: bool = False,
) -> tuple[Block, str]:
    """Parse until a statement matches the regex ``end``; return the block and that statement."""
    parts = []
    for kind, content in tokens:
        if kind == "text":
            parts.append(Constant(content))
        elif kind == "output":
            parts.append(_parse_expression(content, symbols))
        elif re.fullmatch(end, content, re.DOTALL):
            return Block(tuple(parts)), content
        elif content.startswith("if "):
            parts.append(_parse_conditional(tokens, symbols, content, marked))
        elif content == "generation" and not marked:
            parts.append(
                Generation(
                    _parse_block(tokens, symbols, "endgeneration", marked=True)[0]
                )
            )
        else:
            raise TemplateError(f"found '{content}' where '{end}' was expected")
    raise TemplateError(f"'{end}' is missing")


def _parse_conditional(
    tokens: Iterator[tuple[str, str]],
    symbols: Mapping[str, Node],
    statement: str,
    marked: bool,
) -> Node:
    """Parse the remainder of an ``if`` block, starting at ``statement``."""
    if statement == "endif":
        return Block(())
    if statement == "else":
        return _parse_block(tokens, symbols, "endif", marked)[0]
    test = _parse_expression(statement.partition(" ")[2], symbols)
    then, next_statement = _parse_block(tokens, symbols, "elif .*|else|endif", marked)
    return Conditional(
        test, then, _parse_conditional(tokens, symbols, next_statement, marked)
    )


def _parse_expression(source: str, symbols: Mapping[str, Node]) -> Node:
    def convert(node: ast.expr) -> Node:
        match node:
            case ast.Constant(str() | int() as value):
                return Constant(value)
            case ast.Name() | ast.Attribute() if ast.unparse(node) in symbols:
                return symbols[ast.unparse(node)]
            case ast.Tuple(items) | ast.List(items):
                return Call(lambda *values: values, tuple(map(convert, items)))
            case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
                return Call(_OPERATORS[type(op)], (convert(operand),))
            case ast.BinOp(a, op, b) | ast.Compare(a, [op], [b]) if (
                type(op) in _OPERATORS
            ):
                return Call(_OPERATORS[type(op)], (convert(a), convert(b)))
            case ast.BoolOp(op, [first, *others]):
                test = Call(bool, (convert(first),))
                rest = Call(
                    bool,
                    (convert(ast.BoolOp(op, others) if others[1:] else others[0]),),
                )
                if isinstance(op, ast.And):
                    return Conditional(test, rest, Constant(False))
                return Conditional(test, Constant(True), rest)
            case ast.IfExp(test, then, otherwise):
                return Conditional(convert(test), convert(then), convert(otherwise))
            case ast.Call(ast.Name(name), [argument], []) if name in _FUNCTIONS:
                return Call(_FUNCTIONS[name], (convert(argument),))
        raise TemplateError(f"'{ast.unparse(node)}' is not allowed here")

    try:
        return convert(ast.parse(f"({source})", mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"'{source}' is no expression") from error


def _compile_evaluator(node: Node) -> Callable[[Mapping[str, Any]], Any]:
    match node:
        case Constant(value):
            return lambda scope: value
        case Variable(name):
            return operator.itemgetter(name)
        case Call(function, arguments):
            operands = [_compile_evaluator(argument) for argument in arguments]
            return lambda scope: function(*[operand(scope) for operand in operands])
    test, then, otherwise = map(_compile_evaluator, node)
    return lambda scope: (then if test(scope) else otherwise)(scope)


def _compile_writer(node: Node) -> Writer:
    match node:
        case Block(parts):
            writers = [_compile_writer(part) for part in parts]

            def write_block(scope: Mapping[str, Any], output: Output) -> None:
                for write in writers:
                    write(scope, output)

            return write_block
        case Generation(body):
            write_body = _compile_writer(body)

            def write_generation(scope: Mapping[str, Any], output: Output) -> None:
                start = output.length
                write_body(scope, output)
                output.spans.append((start, output.length))

            return write_generation
        case Conditional():
            test, then, otherwise = _compile_evaluator(node.test), *map(
                _compile_writer, node[1:]
            )
            return lambda scope, output: (then if test(scope) else otherwise)(
                scope, output
            )
    evaluate = _compile_evaluator(node)
    return lambda scope, output: output.write(str(evaluate(scope)))
