"""A small template language for text, compiled to Python closures.

    {{ expression }}                                   its value as text
    {% for name in expression %} ... {% endfor %}
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}           marks what a model should learn to write

Expressions hold text, numbers, names, ``value.key``, ``value[key]``,
comparisons, ``and``, ``or``, ``not``, ``+`` and filters (``value | filter``).
``.`` and ``[]`` only read mappings and lists, and nothing can be called, so a
template reaches no more than the values and filters it is given.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

Scope = dict[str, Any]
Value = Callable[[Scope], Any]
# Text, and whether it stands under a generation mark.
Piece = tuple[str, bool]
Body = Callable[[Scope, bool], Iterator[Piece]]

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_COMPARISONS = {
    ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le, ast.Gt: operator.gt,
    ast.GtE: operator.ge, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b,
}


class TemplateError(ValueError):
    """The template is not valid."""


@dataclass(frozen=True)
class Constant:
    """An expression whose value is known when the template is compiled."""

    value: Any


@dataclass
class Node:
    """``text``, ``show``, ``for``, ``if`` (several tests with a body each) or ``generation``."""

    kind: str
    value: Any = None
    name: str = ""
    bodies: list[list[Node]] = field(default_factory=list)


def _item(holder: Any, key: Any) -> Any:
    if isinstance(holder, Mapping):
        return holder.get(key)
    if isinstance(holder, Sequence) and isinstance(key, int):
        return holder[key]
    raise TemplateError(f"cannot read {key!r} here")


class _Expressions:
    """Turns an expression into a ``Constant`` or a function of the names in scope."""

    def __init__(self, constants: Scope, filters: dict[str, Callable[[Any], Any]]) -> None:
        self.constants, self.filters = constants, filters

    def parse(self, source: str) -> Constant | Value:
        try:
            return self.build(ast.parse(source.strip(), mode="eval").body)
        except SyntaxError as error:
            raise TemplateError(f"cannot read expression {source.strip()!r}") from error

    def build(self, node: ast.expr) -> Constant | Value:
        match node:
            case ast.Constant(value=value):
                return Constant(value)
            case ast.Name(id=name):
                return Constant(self.constants[name]) if name in self.constants else lambda scope: scope.get(name)
            case ast.Attribute(value=holder, attr=key):
                return self.apply(lambda h: _item(h, key), holder)
            case ast.Subscript(value=holder, slice=key):
                return self.apply(_item, holder, key)
            case ast.BinOp(left=value, op=ast.BitOr(), right=ast.Name(id=name)) if name in self.filters:
                return self.apply(self.filters[name], value)
            case ast.BinOp(left=left, op=ast.Add(), right=right):
                return self.apply(operator.add, left, right)
            case ast.UnaryOp(op=ast.Not(), operand=value):
                return self.apply(operator.not_, value)
            case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in _COMPARISONS:
                return self.apply(_COMPARISONS[type(op)], left, right)
            case ast.BoolOp(op=op, values=values):
                return self.either([self.build(v) for v in values], isinstance(op, ast.Or))
        raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")

    def apply(self, function: Callable, *nodes: ast.expr) -> Constant | Value:
        parts = [self.build(n) for n in nodes]
        if all(isinstance(p, Constant) for p in parts):
            return Constant(function(*[p.value for p in parts]))
        parts = [_function(p) for p in parts]
        if len(parts) == 1:
            return lambda scope, only=parts[0]: function(only(scope))
        return lambda scope: function(*[p(scope) for p in parts])

    def either(self, parts: list[Constant | Value], stop: bool) -> Constant | Value:
        """``or`` (stop at the first true value) and ``and`` (at the first false one)."""
        while len(parts) > 1 and isinstance(parts[0], Constant):
            if bool(parts[0].value) == stop:
                return parts[0]
            parts = parts[1:]
        if len(parts) == 1:
            return parts[0]
        *first, last = map(_function, parts)

        def value(scope: Scope) -> Any:
            for part in first:
                found = part(scope)
                if bool(found) == stop:
                    return found
            return last(scope)

        return value


def _function(part: Constant | Value) -> Value:
    return (lambda scope, value=part.value: value) if isinstance(part, Constant) else part


def parse(source: str, expressions: _Expressions) -> list[Node]:
    """The syntax tree of a template."""
    root: list[Node] = []
    open_nodes: list[tuple[Node, list[Node]]] = []
    body, at = root, 0
    for tag in _TAG.finditer(source):
        body.append(Node("text", source[at : tag.start()]))
        at = tag.end()
        if tag[1] is not None:
            body.append(Node("show", expressions.parse(tag[1])))
            continue
        word, _, rest = tag[2].strip().partition(" ")
        inside = open_nodes[-1][0] if open_nodes else None
        if word in ("for", "if", "generation"):
            node = Node(word, bodies=[[]])
            if word == "for":
                node.name, found, rest = (s.strip() for s in rest.partition(" in "))
                if not found or not node.name.isidentifier():
                    raise TemplateError(f"cannot read {tag[0]}")
            if word != "generation":
                node.value = [expressions.parse(rest)]
            body.append(node)
            open_nodes.append((node, body))
            body = node.bodies[0]
        elif word in ("elif", "else") and inside and inside.kind == "if" and len(inside.value) == len(inside.bodies):
            # A last body without a test is the else part.
            inside.value += [expressions.parse(rest)] if word == "elif" else []
            inside.bodies.append([])
            body = inside.bodies[-1]
        elif inside and word == f"end{inside.kind}":
            body = open_nodes.pop()[1]
        else:
            raise TemplateError(f"unexpected {tag[0]}")
    if open_nodes:
        raise TemplateError(f"{open_nodes[-1][0].kind} is not closed")
    body.append(Node("text", source[at:]))
    return root


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def fold(nodes: list[Node]) -> list[Node]:
    """The same tree without what is known beforehand: constant values become text, decided branches their body."""
    found: list[Node] = []
    for node in nodes:
        if node.kind == "show" and isinstance(node.value, Constant):
            node = Node("text", _text(node.value.value))
        new = [node]
        if node.kind == "if":
            tests = [*node.value, *[Constant(True)] * (len(node.bodies) - len(node.value))]
            open_branches = [(t, fold(b)) for t, b in zip(tests, node.bodies) if not isinstance(t, Constant) or t.value]
            sure = next((i for i, (t, _) in enumerate(open_branches) if isinstance(t, Constant)), len(open_branches))
            open_branches = open_branches[: sure + 1]
            new = [Node("if", [t for t, _ in open_branches], bodies=[b for _, b in open_branches])] if open_branches else []
            if sure == 0 and open_branches:
                new = open_branches[0][1]
        elif node.bodies:
            new = [Node(node.kind, node.value, node.name, [fold(b) for b in node.bodies])]
        for node in new:
            if node.kind == "text" and found and found[-1].kind == "text":
                found[-1] = Node("text", found[-1].value + node.value)
            elif node.kind != "text" or node.value:
                found.append(node)
    return found


def _closure(node: Node) -> Body:
    if node.kind == "text":
        return lambda scope, marked, text=node.value: iter(((text, marked),))
    if node.kind == "show":
        return lambda scope, marked, value=node.value: iter(((_text(value(scope)), marked),))
    bodies = [_sequence(b) for b in node.bodies]
    if node.kind == "generation":
        return lambda scope, marked: bodies[0](scope, True)
    tests = [_function(t) for t in node.value]
    if node.kind == "if":

        def choose(scope: Scope, marked: bool) -> Iterator[Piece]:
            for test, body in zip(tests, bodies):
                if test(scope):
                    return body(scope, marked)
            return iter(())

        return choose

    def repeat(scope: Scope, marked: bool) -> Iterator[Piece]:
        for item in tests[0](scope):
            yield from bodies[0]({**scope, node.name: item}, marked)

    return repeat


def _sequence(nodes: list[Node]) -> Body:
    parts = [_closure(n) for n in nodes]

    def run(scope: Scope, marked: bool) -> Iterator[Piece]:
        for part in parts:
            yield from part(scope, marked)

    return run


def compile_template(
    source: str, filters: dict[str, Callable[[Any], Any]] | None = None, constants: Scope | None = None
) -> Callable[[Scope], Iterator[Piece]]:
    """A function from the values of names to the pieces of the rendered text, in order.

    Loops take their items one by one, so a long sequence is never held. Names
    that have no value are empty; ``constants`` are worked in here and now.
    """
    body = _sequence(fold(parse(source, _Expressions(constants or {}, filters or {}))))
    return lambda scope: body(scope, False)
