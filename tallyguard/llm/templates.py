"""Chat template compiler: parses source into an AST, folds constants and compiles to closures.

    {{ expression }}
    {% for name in expression %} ... {% endfor %}
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}     marks the text a model is trained to generate

A dash, as in ``{%- ... -%}``, strips whitespace on that side of the tag. Expressions use Python
syntax restricted to `ALLOWED_OPERATORS` and `ALLOWED_FUNCTIONS`, and ``a.b`` is a key lookup.
Nothing is passed to ``eval`` or ``getattr``, so a template can only access the values passed to it.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

ALLOWED_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda left, right: operator.index(left) % right,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
    ast.Not: operator.not_,
    ast.USub: operator.neg,
}
ALLOWED_FUNCTIONS = {
    "length": len,
    "lower": str.lower,
    "upper": str.upper,
    "title": str.title,
}

_TAG_RE = re.compile(r"\{\{(-?)(.*?)(-?)\}\}|\{%(-?)(.*?)(-?)%\}", re.DOTALL)
_LOOP_RE = re.compile(r"(\w+)\s+in\s+(.+)", re.DOTALL)


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature that the sandbox does not allow."""


class Node(NamedTuple):
    """A node in the template AST.

    ``value`` is a constant's value, the name of a variable or loop variable, or a call's function.
    """

    kind: str
    value: object = None
    children: tuple["Node", ...] = ()


class RenderOutput:
    """A buffer for rendered text and the spans of its generation blocks."""

    def __init__(self):
        self.pieces: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        """Append ``text`` to the buffer."""
        self.pieces.append(text)
        self.length += len(text)


Closure = Callable[[Mapping[str, object], RenderOutput], object]


def compile_template(
    source: str,
    constants: Mapping[str, object] | None = None,
    divided: str | None = None,
) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """Compile a template into a function that renders it with the given variables.

    The function returns the text and its generation spans, with offsets in code points.
    ``divided`` names a list variable that is rendered in parts; see `rewrite_for_parts`.
    """
    tree = fold_constants(parse(source), constants or {})
    compiled_fn = _compile_node(rewrite_for_parts(tree, divided) if divided else tree)

    def render(**variables: object) -> tuple[str, list[tuple[int, int]]]:
        output = RenderOutput()
        compiled_fn(variables, output)
        return "".join(output.pieces), output.spans

    return render


def parse(source: str) -> Node:
    """Parse template source into an AST."""
    return _parse_block(_tokens(source), ("end of template",))[0]


def fold_constants(node: Node, constants: Mapping[str, object]) -> Node:
    """Return the AST with constant expressions evaluated and dead branches removed."""
    if node.kind == "variable" and node.value in constants:
        return Node("constant", constants[node.value])
    if node.kind == "for":
        iterable, body = node.children
        unshadowed = {
            name: value for name, value in constants.items() if name != node.value
        }
        return node._replace(
            children=(
                fold_constants(iterable, constants),
                fold_constants(body, unshadowed),
            )
        )
    if (
        node.kind == "if"
        and (condition := fold_constants(node.children[0], constants)).kind
        == "constant"
    ):
        return fold_constants(node.children[1 if condition.value else 2], constants)

    children = tuple(fold_constants(child, constants) for child in node.children)
    all_constant = all(child.kind == "constant" for child in children)
    if node.kind == "call" and all_constant:
        return Node("constant", node.value(*[child.value for child in children]))
    if node.kind == "write" and all_constant:
        return Node("text", str(children[0].value))
    return (
        _flatten_statements(children)
        if node.kind == "block"
        else node._replace(children=children)
    )


def rewrite_for_parts(tree: Node, divided: str) -> Node:
    """Rewrite the AST so that the list variable ``divided`` can be rendered in parts.

    Concatenating the rendered parts gives the same text as rendering the full list. Statements
    before the loop over the list run only if ``is_first_part`` is true, and statements after it
    only if ``is_last_part`` is true. Since no part contains the full list, the list must be
    referenced exactly once, as the iterable of a top-level loop.
    """
    statements = tree.children if tree.kind == "block" else (tree,)
    iterable = Node("variable", divided)

    def count_references(node: Node) -> int:
        return (node == iterable) + sum(map(count_references, node.children))

    def wrap_in_conditional(variable: str, body: tuple[Node, ...]) -> Node:
        branches = Node("block", children=body), Node("block")
        return Node("if", children=(Node("variable", variable), *branches))

    for i, statement in enumerate(statements):
        if (
            statement.kind == "for"
            and statement.children[0] == iterable
            and count_references(tree) == 1
        ):
            header = wrap_in_conditional("is_first_part", statements[:i])
            footer = wrap_in_conditional("is_last_part", statements[i + 1 :])
            return Node("block", children=(header, statement, footer))
    raise TemplateError(
        f"{divided} must be read by one outermost loop, and nowhere else"
    )


def _flatten_statements(statements: tuple[Node, ...]) -> Node:
    """Flatten nested blocks and merge adjacent text nodes."""
    flattened = []
    for node in statements:
        for statement in node.children if node.kind == "block" else [node]:
            if flattened and statement.kind == flattened[-1].kind == "text":
                statement = Node("text", flattened.pop().value + statement.value)
            flattened.append(statement)
    return (
        flattened[0]
        if len(flattened) == 1
        else Node("block", children=tuple(flattened))
    )


def _tokens(source: str) -> Iterator[tuple[str, str]]:
    """Yield (keyword, argument) tokens, using "{text}" for plain text and "{{" for expressions."""
    last_end, strip_after = 0, False
    for tag in [*_TAG_RE.finditer(source), None]:
        text = source[last_end : tag.start() if tag else None]
        text = text.lstrip() if strip_after else text
        if not tag:
            yield from (("{text}", text), ("end of template", ""))
            return
        is_expression = tag[2] is not None
        strip_before, content, strip_after = (
            tag.groups()[:3] if is_expression else tag.groups()[3:]
        )
        keyword, argument = [*content.split(maxsplit=1), "", ""][:2]
        yield "{text}", text.rstrip() if strip_before else text
        yield ("{{", content) if is_expression else (keyword, argument)
        last_end = tag.end()


def _parse_block(
    tokens: Iterator[tuple[str, str]], terminators: tuple[str, ...]
) -> tuple[Node, str, str]:
    """Parse up to a keyword in ``terminators`` and return the block, that keyword and its argument."""
    statements = []
    keyword, argument = next(tokens)
    while keyword not in terminators:
        if keyword == "{text}":
            if "{{" in argument or "{%" in argument:
                raise TemplateError(f"unclosed tag in {argument!r}")
            statements += [Node("text", argument)] if argument else []
        elif keyword == "{{":
            statements.append(Node("write", children=(_parse_expression(argument),)))
        elif keyword == "if":
            statements.append(_parse_conditional(tokens, argument))
        elif keyword == "for" and (loop_match := _LOOP_RE.fullmatch(argument)):
            body = _parse_block(tokens, ("endfor",))[0]
            statements.append(
                Node("for", loop_match[1], (_parse_expression(loop_match[2]), body))
            )
        elif keyword == "generation":
            statements.append(
                Node("generation", None, _parse_block(tokens, ("endgeneration",))[:1])
            )
        else:
            raise TemplateError(
                f"expected {' or '.join(terminators)}, found {keyword} {argument}"
            )
        keyword, argument = next(tokens)
    return Node("block", children=tuple(statements)), keyword, argument


def _parse_conditional(tokens: Iterator[tuple[str, str]], condition: str) -> Node:
    body, keyword, argument = _parse_block(tokens, ("elif", "else", "endif"))
    if keyword == "elif":
        else_branch = _parse_conditional(tokens, argument)
    else:
        else_branch = (
            _parse_block(tokens, ("endif",))[0] if keyword == "else" else Node("block")
        )
    return Node("if", children=(_parse_expression(condition), body, else_branch))


def _parse_expression(source: str) -> Node:
    try:
        return _convert_allowed_ast(ast.parse(source.strip(), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"cannot read {source.strip()!r}") from error


def _convert_allowed_ast(node: ast.expr) -> Node:
    def build_call(function: Callable, *arguments: ast.expr) -> Node:
        return Node("call", function, tuple(map(_convert_allowed_ast, arguments)))

    match node:
        case ast.Constant(value):
            return Node("constant", value)
        case ast.Name(name):
            return Node("variable", name)
        case ast.Attribute(container, name) if not name.startswith("_"):
            return build_call(operator.getitem, container, ast.Constant(name))
        case ast.Subscript(container, key):
            return build_call(operator.getitem, container, key)
        case ast.List(items) | ast.Tuple(items):
            return build_call(lambda *values: values, *items)
        case ast.UnaryOp(op, operand) if type(op) in ALLOWED_OPERATORS:
            return build_call(ALLOWED_OPERATORS[type(op)], operand)
        case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
            type(op) in ALLOWED_OPERATORS
        ):
            return build_call(ALLOWED_OPERATORS[type(op)], left, right)
        case ast.Call(ast.Name(name), [argument], []) if name in ALLOWED_FUNCTIONS:
            return build_call(ALLOWED_FUNCTIONS[name], argument)
        case ast.IfExp(condition, body, else_branch):
            return Node(
                "if",
                children=tuple(
                    map(_convert_allowed_ast, (condition, body, else_branch))
                ),
            )
        case ast.BoolOp(op, [first, *others]):
            rest = ast.BoolOp(op, others) if len(others) > 1 else others[0]
            branches = (rest, first) if isinstance(op, ast.And) else (first, rest)
            return _convert_allowed_ast(ast.IfExp(first, *branches))
    raise TemplateError(f"templates cannot use {ast.unparse(node)!r}")


def _compile_node(node: Node) -> Closure:
    """Compile ``node`` to a closure, dispatching on node kind at compile time instead of render time."""
    value = node.value
    child_fns = [_compile_node(child) for child in node.children]

    def render_block(scope: Mapping[str, object], output: RenderOutput) -> None:
        for child_fn in child_fns:
            child_fn(scope, output)

    def render_loop(scope: Mapping[str, object], output: RenderOutput) -> None:
        for item in child_fns[0](scope, output):
            child_fns[1]({**scope, value: item}, output)

    def render_generation(scope: Mapping[str, object], output: RenderOutput) -> None:
        start = output.length
        num_prior_spans = len(output.spans)
        child_fns[0](scope, output)
        output.spans[num_prior_spans:] = [(start, output.length)]

    return {
        "constant": lambda scope, output: value,
        "variable": lambda scope, output: scope[value],
        "call": lambda scope, output: value(
            *[child_fn(scope, output) for child_fn in child_fns]
        ),
        "if": lambda scope, output: child_fns[1 if child_fns[0](scope, output) else 2](
            scope, output
        ),
        "text": lambda scope, output: output.write(value),
        "write": lambda scope, output: output.write(str(child_fns[0](scope, output))),
        "block": render_block,
        "for": render_loop,
        "generation": render_generation,
    }[node.kind]
