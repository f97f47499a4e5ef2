"""Renders conversations through templates of a small, closed language.

A template is parsed into a syntax tree, constant parts are folded, and the tree becomes nested
Python closures.  Templates can read the values they are given and nothing else: there are no
calls, attributes of Python objects or loops without end.

    {{ value | filter }}                      the text of a value
    {% for m in messages %} ... {% endfor %}  once for each element
    {% if a == "b" %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}  text that a model is trained to write

Values are names, fields (``m.role``), strings in double quotes and integers.  ``==``, ``!=`` and
``+`` join two values.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROL = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_CONTROL = re.compile("(?=" + "|".join(map(re.escape, CONTROL)) + ")(.)")
_TAGS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_VALUES = re.compile(r'\s*(?:"([^"]*)"|(\d+)|([A-Za-z_]\w*(?:\.\w+)*)|(==|!=|\+|\|))')

# Each turn is <s>role[INST]text</s>; what assistants say is marked as generated.
TURNS = ('{% for m in messages %}<s>{{ m.role | escape }}[INST]{% if m.role == "assistant" %}{% generation %}{{ m.text | escape }}{% endgeneration %}'
         '{% else %}{{ m.text | escape }}{% endif %}</s>{% endfor %}')


class TemplateError(ValueError):
    """A template breaks the language's rules."""


def escape(text: str) -> str:
    """``text`` with a backslash inside every control string, and its own backslashes doubled."""
    return _CONTROL.sub(r"\1\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}


@dataclass(frozen=True)
class Text:
    text: str


@dataclass(frozen=True)
class Name:
    path: tuple[str, ...]


@dataclass(frozen=True)
class Apply:
    operator: str
    parts: tuple


@dataclass(frozen=True)
class Block:
    kind: str  # for, if, generation
    head: object
    body: tuple
    other: tuple = ()


def parse(template: str) -> tuple:
    """The syntax tree of a template: a sequence of nodes."""
    pieces, at = [], 0
    for tag in _TAGS.finditer(template):
        pieces += [("text", template[at:tag.start()]), ("value", tag[1]) if tag[1] is not None else ("tag", tag[2].strip())]
        at = tag.end()
    pieces.append(("text", template[at:]))
    nodes, end = _parse_body(iter(pieces))
    if end:
        raise TemplateError(f"{end} without a start")
    return nodes


def _parse_body(pieces: Iterator[tuple[str, str]]) -> tuple[tuple, str]:
    nodes: list = []
    for kind, content in pieces:
        word = content.split(None, 1)[0] if kind == "tag" and content else ""
        if kind == "text":
            nodes.append(Text(content))
        elif kind == "value":
            nodes.append(_parse_value(content))
        elif word in ("else", "endif", "endfor", "endgeneration"):
            return tuple(nodes), word
        elif word in ("for", "if", "generation"):
            body, end = _parse_body(pieces)
            other: tuple = ()
            if word == "if" and end == "else":
                other, end = _parse_body(pieces)
            if end != "end" + word:
                raise TemplateError(f"{word} ends with {end or 'the template'}")
            head = None
            if word == "for":
                loop = re.fullmatch(r"for\s+(\w+)\s+in\s+(.+)", content, re.S)
                if not loop:
                    raise TemplateError(content)
                head = (loop[1], _parse_value(loop[2]))
            elif word == "if":
                head = _parse_value(content[2:])
            nodes.append(Block(word, head, body, other))
        else:
            raise TemplateError(f"unknown tag {content!r}")
    return tuple(nodes), ""


def _parse_value(source: str) -> object:
    tokens, at = [], 0
    while source[at:].strip():
        found = _VALUES.match(source, at)
        if not found:
            raise TemplateError(f"cannot read {source[at:]!r}")
        string, number, name, operator = found.groups()
        tokens.append(operator or (Name(tuple(name.split("."))) if name else Text(number or string or "")))
        at = found.end()
    if len(tokens) % 2 == 0 or any(isinstance(t, str) != bool(k % 2) for k, t in enumerate(tokens)):
        raise TemplateError(f"cannot read {source!r}")
    value = tokens[0]
    for operator, right in zip(tokens[1::2], tokens[2::2]):
        if operator == "|" and (not isinstance(right, Name) or right.path[0] not in FILTERS):
            raise TemplateError(f"unknown filter in {source!r}")
        value = Apply(operator, (value, right))
    return value


def fold(nodes: Sequence) -> tuple:
    """The same tree with constant expressions computed, dead branches dropped and texts joined."""
    out: list = []
    for node in nodes:
        if isinstance(node, Apply):
            node = _fold_value(node)
        elif isinstance(node, Block):
            body, other = fold(node.body), fold(node.other)
            head = _fold_value(node.head) if node.kind == "if" else node.head
            if node.kind == "if" and isinstance(head, Text):
                parts = body if head.text else other
            else:
                parts = (Block(node.kind, head, body, other),) if body or other else ()
            for part in parts:
                _append(out, part)
            continue
        _append(out, node)
    return tuple(out)


def _append(nodes: list, node: object) -> None:
    if isinstance(node, Text) and nodes and isinstance(nodes[-1], Text):
        node = Text(nodes.pop().text + node.text)
    if node != Text(""):
        nodes.append(node)


def _fold_value(value: object) -> object:
    if not isinstance(value, Apply):
        return value
    left, right = map(_fold_value, value.parts)
    if isinstance(left, Text) and (isinstance(right, Text) or value.operator == "|"):
        return Text(_operate(value.operator, left.text, right.path[0] if value.operator == "|" else right.text))
    return Apply(value.operator, (left, right))


def _operate(operator: str, left: str, right: str) -> str:
    if operator == "|":
        return FILTERS[right](left)
    if operator == "+":
        return left + right
    return "true" if (left == right) == (operator == "==") else ""


@dataclass
class Output:
    """Rendered text, and the character ranges that were generated."""
    parts: list[str]
    length: int
    generated: list[tuple[int, int]]

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


Step = Callable[[dict, Output], None]


def compile_template(template: str) -> Callable[[Mapping], tuple[str, list[tuple[int, int]]]]:
    """A function from values to (text, generated ranges)."""
    run = _compile_body(fold(parse(template)))

    def render(values: Mapping) -> tuple[str, list[tuple[int, int]]]:
        out = Output([], 0, [])
        run(dict(values), out)
        return "".join(out.parts), out.generated

    return render


def _compile_body(nodes: Sequence) -> Step:
    steps = [_compile_node(n) for n in nodes]

    def run(values: dict, out: Output) -> None:
        for step in steps:
            step(values, out)

    return run


def _compile_node(node: object) -> Step:
    if isinstance(node, Text):
        return lambda values, out: out.write(node.text)
    if not isinstance(node, Block):
        value = _compile_value(node)
        return lambda values, out: out.write(_as_text(value(values)))
    body, other = _compile_body(node.body), _compile_body(node.other)
    if node.kind == "if":
        test = _compile_value(node.head)
        return lambda values, out: (body if test(values) else other)(values, out)
    if node.kind == "generation":
        def generate(values: dict, out: Output) -> None:
            start = out.length
            body(values, out)
            out.generated.append((start, out.length))
        return generate
    name, items = node.head[0], _compile_value(node.head[1])

    def loop(values: dict, out: Output) -> None:
        for item in items(values) or ():
            body(values | {name: item}, out)
    return loop


def _compile_value(value: object) -> Callable[[dict], object]:
    if isinstance(value, Text):
        return lambda values: value.text
    if isinstance(value, Name):
        def read(values: dict) -> object:
            found: object = values
            for part in value.path:
                found = found.get(part) if isinstance(found, Mapping) else None
            return found
        return read
    left = _compile_value(value.parts[0])
    if value.operator == "|":
        change = FILTERS[value.parts[1].path[0]]
        return lambda values: change(_as_text(left(values)))
    right = _compile_value(value.parts[1])
    return lambda values: _operate(value.operator, _as_text(left(values)), _as_text(right(values)))


def _as_text(value: object) -> str:
    return "" if value is None else str(value)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that ``TURNS`` wrote."""
    return [tuple(map(unescape, turn.removeprefix("<s>").split("[INST]"))) for turn in formatted.split("</s>")[:-1]]


def format_conversations(turns: DataFrame, template: str = TURNS, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: conv_id, formatted, generated (character ranges of ``formatted``).

    Turns are in the order of ``turn_col``, null first; ties and repeated rows are all kept, ordered
    by role and text.  Null roles and texts are empty.  Rows without an id form one conversation.
    A conversation is one training example and has to fit a task's memory.
    """
    render = compile_template(template)
    kind = turns.schema[id_col].dataType.simpleString()
    grouped = turns.groupBy(F.col(id_col).alias("conv_id")).agg(F.sort_array(F.collect_list(
        F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text")))).alias("messages"))
    spans = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [render({"messages": m}) for m in batch.column("messages").to_pylist()]
            marks = [[{"start": a, "end": b} for a, b in generated] for _, generated in done]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array([t for t, _ in done], pa.string()), pa.array(marks, spans)], ["conv_id", "formatted", "generated"])

    return grouped.mapInArrow(write, f"conv_id {kind}, formatted string, generated array<struct<start: long, end: long>>")
