"""Chat formatting with compiled templates.

A template is text with ``{{ value }}``, ``{% for x in list %}``,
``{% if condition %}``, ``{% elif %}``, ``{% else %}``, ``{% end %}`` and
``{% generation %}`` around what a model shall learn to write. Values are
names, fields of them (``message.role``), ``'text'``, comparisons with ``==``
and ``!=``, ``and``, ``or``, ``not``, ``+`` and filters after ``|``. There are no
calls, attributes or imports: a template sees its variables and nothing else.

``compile_template`` parses a template into a tree, folds what is constant and
returns one closure that writes a conversation piece by piece.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, STOP = "<|im_start|>", "<|im_end|>"

#: One line with the role, then the text; only assistant texts are learned.
TURNS = (
    "{% for message in messages %}"
    "{{ '" + START + "' + (message.role | line | plain) }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | plain }}{% end %}"
    "{% else %}{{ message.text | plain }}{% end %}"
    "{{ '" + STOP + "' }}\n"
    "{% end %}"
)


def plain(text: str) -> str:
    """``text`` in which no control string can start: ``<|`` gets a backslash inside, ``<\\|`` one more."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unplain(text: str) -> str:
    """The text that ``plain`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def line(text: str) -> str:
    """``text`` without line breaks, which become ``\\n``."""
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def unline(text: str) -> str:
    """The text that ``line`` was given."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


FILTERS: dict[str, Callable[[str], str]] = {"plain": plain, "line": line, "trim": str.strip, "upper": str.upper, "lower": str.lower}

TOKEN = re.compile(r"\s*(?:(?P<text>'[^']*')|(?P<name>[A-Za-z_]\w*(?:\.[A-Za-z_]\w*)*)|(?P<sign>==|!=|[+|()]))")


class TemplateError(ValueError):
    """A template that can't be compiled."""


class Value:
    """An expression's tree: ``kind`` and its parts; ``constant`` holds folded text."""

    def __init__(self, kind: str, *parts):
        self.kind, self.parts = kind, parts

    @property
    def constant(self) -> bool:
        return self.kind == "text"


class Expression:
    """Reads one expression, loosest binding first."""

    def __init__(self, source: str):
        self.tokens, at, source = [], 0, source.rstrip()
        while at < len(source):
            found = TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"unexpected text in expression: {source[at:]!r}")
            self.tokens.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()
        self.tokens.append(("end", ""))

    def take(self, *wanted: str) -> str | None:
        if self.tokens[0][0] != "text" and self.tokens[0][1] in wanted:
            return self.tokens.pop(0)[1]
        return None

    def read(self) -> Value:
        value = self.either()
        if self.tokens[0][0] != "end":
            raise TemplateError(f"unexpected {self.tokens[0][1]!r} in expression")
        return value

    def chain(self, below: Callable[[], Value], *signs: str) -> Value:
        value = below()
        while sign := self.take(*signs):
            value = folded(Value(sign, value, below()))
        return value

    def either(self) -> Value:
        return self.chain(lambda: self.chain(self.negated, "and"), "or")

    def negated(self) -> Value:
        return folded(Value("not", self.negated())) if self.take("not") else self.chain(lambda: self.chain(self.filtered, "+"), "==", "!=")

    def filtered(self) -> Value:
        value = self.single()
        while self.take("|"):
            name = self.tokens.pop(0)[1]
            if name not in FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            value = folded(Value("filter", value, name))
        return value

    def single(self) -> Value:
        kind, found = self.tokens.pop(0)
        if kind == "text":
            return Value("text", found[1:-1])
        if kind == "name":
            return Value("name", *found.split("."))
        if found == "(":
            value = self.either()
            if not self.take(")"):
                raise TemplateError("a bracket is not closed")
            return value
        raise TemplateError(f"unexpected {found or 'end'!r} in expression")


def folded(value: Value) -> Value:
    """The text that a value always has, if all its parts are constant; false is the empty text."""
    inner = [p for p in value.parts if isinstance(p, Value)]
    if not all(p.constant for p in inner):
        return value
    result = evaluator(value)({})
    return Value("text", result if isinstance(result, str) else "true" if result else "")


def evaluator(value: Value) -> Callable[[dict], object]:
    """A closure that gives an expression's value from the variables."""
    kind, parts = value.kind, value.parts
    if kind == "text":
        return lambda scope, text=parts[0]: text
    if kind == "name":
        first, *fields = parts

        def look_up(scope: dict) -> object:
            found = scope.get(first)
            for field in fields:
                found = found.get(field) if isinstance(found, dict) else None
            return "" if found is None else found

        return look_up
    if kind == "filter":
        inner, change = evaluator(parts[0]), FILTERS[parts[1]]
        return lambda scope: change(str(inner(scope)))
    left = evaluator(parts[0])
    if kind == "not":
        return lambda scope: not left(scope)
    right = evaluator(parts[1])
    return {
        "+": lambda scope: str(left(scope)) + str(right(scope)),
        "==": lambda scope: left(scope) == right(scope),
        "!=": lambda scope: left(scope) != right(scope),
        "and": lambda scope: left(scope) and right(scope),
        "or": lambda scope: left(scope) or right(scope),
    }[kind]


#: What a template writes: a piece of text and whether the model learns it.
Piece = tuple[str, bool]
Writer = Callable[[dict, bool], Iterator[Piece]]


def parse(template: str) -> list[tuple]:
    """The template's tree: ``(kind, ...)`` nodes, with constant text joined and constant branches decided."""
    parts = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", template, flags=re.S)
    nodes, rest = _block(iter(parts))
    if rest:
        raise TemplateError(f"unexpected {rest!r}")
    return nodes


def _block(parts: Iterator[str]) -> tuple[list[tuple], str]:
    nodes: list[tuple] = []

    def add(*more: tuple) -> None:
        for node in more:
            if node[0] == "text" and nodes and nodes[-1][0] == "text":
                node = ("text", nodes.pop()[1] + node[1])
            if node != ("text", ""):
                nodes.append(node)

    for part in parts:
        if part.startswith("{{"):
            value = Expression(part[2:-2]).read()
            add(("text", value.parts[0]) if value.constant else ("value", value))
        elif not part.startswith("{%"):
            add(("text", part))
        else:
            word, _, more = part[2:-2].strip().partition(" ")
            if word in ("end", "else", "elif"):
                return nodes, f"{word} {more}".strip()
            if word == "generation":
                add(("generation", _closed(parts)))
            elif word == "for" and (found := re.fullmatch(r"\s*(\w+)\s+in\s+(.+)", more, re.S)):
                add(("for", found[1], Expression(found[2]).read(), _closed(parts)))
            elif word == "if":
                add(*_branches(more, parts))
            else:
                raise TemplateError(f"unknown tag {part!r}")
    return nodes, ""


def _closed(parts: Iterator[str]) -> list[tuple]:
    nodes, rest = _block(parts)
    if rest != "end":
        raise TemplateError(f"expected an end tag, found {rest or 'the end of the template'!r}")
    return nodes


def _branches(condition: str, parts: Iterator[str]) -> list[tuple]:
    """An ``if`` node, or just the nodes of the branch that a constant condition takes."""
    test = Expression(condition).read()
    yes, rest = _block(parts)
    if rest.startswith("elif "):
        no = _branches(rest[5:], parts)
    elif rest == "else":
        no = _closed(parts)
    elif rest == "end":
        no = []
    else:
        raise TemplateError("an if tag is not closed")
    return (yes if test.parts[0] else no) if test.constant else [("if", test, yes, no)]


def writer(nodes: list[tuple]) -> Writer:
    """One closure for a list of nodes."""
    steps = [_step(*node) for node in nodes]

    def write(scope: dict, learned: bool) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope, learned)

    return write


def _step(kind: str, *parts) -> Writer:
    if kind == "text":
        return lambda scope, learned: iter(((parts[0], learned),))
    if kind == "generation":
        inner = writer(parts[0])
        return lambda scope, learned: inner(scope, True)
    if kind == "value":
        value = evaluator(parts[0])
        return lambda scope, learned: iter(((str(value(scope)), learned),))
    if kind == "if":
        test, yes, no = evaluator(parts[0]), writer(parts[1]), writer(parts[2])
        return lambda scope, learned: (yes if test(scope) else no)(scope, learned)
    name, items, body = parts[0], evaluator(parts[1]), writer(parts[2])

    def loop(scope: dict, learned: bool) -> Iterator[Piece]:
        for item in items(scope) or ():
            yield from body(scope | {name: item}, learned)

    return loop


def compile_template(template: str) -> Callable[[Iterable[dict]], tuple[str, list[tuple[int, int]]]]:
    """A function from messages to the formatted text and the spans (in characters) that are learned."""
    write = writer(parse(template))

    def render(messages: Iterable[dict]) -> tuple[str, list[tuple[int, int]]]:
        pieces, spans, at = [], [], 0
        for text, learned in write({"messages": messages}, False):
            pieces.append(text)
            if learned and text:
                spans.append((at, at + len(text)))
            at += len(text)
        return "".join(pieces), spans

    return render


SPANS = "array<struct<start: int, stop: int>>"


def format_conversations(turns: DataFrame, template: str = TURNS) -> DataFrame:
    """One row per conversation: ``(conv_id, formatted, learned)``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Rows are ordered by
    turn (null first), equal turns by role and text; repeated rows are turns of
    their own. Null roles and texts are empty, and rows with a null ``conv_id``
    are one conversation. ``learned`` lists the spans inside ``{% generation %}``.
    Rows arrive sorted and are rendered one after the other, so a task holds one
    formatted conversation, not its group of rows. Other columns are not read.
    """
    compile_template(template)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template)
        rows = (row for batch in batches for row in batch.to_pylist())
        made, size = [], 0
        for conv_id, group in itertools.groupby(rows, key=lambda row: row["conv_id"]):
            text, spans = write({"role": row["role"] or "", "text": row["text"] or ""} for row in group)
            made.append({"conv_id": conv_id, "formatted": text, "learned": [{"start": a, "stop": b} for a, b in spans]})
            size += len(text)
            if size > 4_000_000:
                yield pa.RecordBatch.from_pylist(made, FORMATTED)
                made, size = [], 0
        yield pa.RecordBatch.from_pylist(made, FORMATTED)

    order = ["conv_id", "turn", "role", "text"]
    spread = turns.select(F.col("conv_id").cast("long").alias("conv_id"), *order[1:]).repartition("conv_id")
    return spread.sortWithinPartitions(*order).mapInArrow(render, f"conv_id long, formatted string, learned {SPANS}")


FORMATTED = pa.schema(
    [("conv_id", pa.int64()), ("formatted", pa.string()), ("learned", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))]
)

TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(STOP) + r"\n", re.S)


def read_back(formatted: DataFrame) -> DataFrame:
    """``formatted`` (by ``TURNS``) with ``turns`` (role and text of each) and ``learned_text``, both unescaped."""

    @F.arrow_udf("struct<turns: array<struct<role: string, text: string>>, learned_text: string>")
    def parsed(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in columns:
            out = []
            for text, learned in zip(texts, spans):
                text = text.as_py()
                turns = [{"role": unline(unplain(role)), "text": unplain(said)} for role, said in TURN.findall(text)]
                out.append({"turns": turns, "learned_text": "".join(unplain(text[s["start"] : s["stop"]]) for s in learned.as_py())})
            yield pa.array(out, READ)

    return formatted.withColumn("read", parsed("formatted", "learned")).select(*formatted.columns, "read.turns", "read.learned_text")


READ = pa.struct([("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("learned_text", pa.string())])
