"""Chat formatting with a small compiled template language.

A template is text with ``{{ expression }}`` and these tags::

    {% for message in messages %} ... {% endfor %}
    {% if expression %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}      text that a model learns to write

Expressions know string literals, ``message.role``, ``message.text``, ``loop.first``,
``loop.last``, ``==``, ``!=``, ``+``, ``and``, ``or``, ``not``, parentheses and the filters
of ``FILTERS``.  Nothing else can be reached, so templates from elsewhere are safe.
The template is parsed into a tree, constants are folded and the rest becomes
Python closures that write text piece by piece.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartoflux.llm.common import record_batches
from cartoflux.session import ship_package

PART_CHARS = 4 << 20  # a longer conversation is returned in several parts


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, and one more where some are, so no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The inverse of ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def one_line(text: str) -> str:
    """Write line feeds as ``\\n`` and backslashes twice."""
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def many_lines(text: str) -> str:
    """The inverse of ``one_line``."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "one_line": one_line, "trim": str.strip}
FIELDS = {"message.role", "message.text", "loop.first", "loop.last"}

CHAT_TEMPLATE = (
    "{% for message in messages %}<|im_start|>{{ message.role | one_line | escape }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)

PARTS = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int32(),
        "text": pa.string(),
        "loss": pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()})),
    }
)
DIGESTS = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_TOKEN = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*')|([a-z_]+(?:\.[a-z_]+)?)|(==|!=|[+|()]))")
Node = tuple
Piece = tuple[str, bool]  # text, and whether the model learns it


class TemplateError(ValueError):
    """A template that the language doesn't allow."""


class _Expression:
    """Recursive-descent parser of one expression into nested tuples."""

    def __init__(self, source: str):
        self.tokens, at, source = [], 0, source.rstrip()
        while at < len(source):
            match = _TOKEN.match(source, at)
            if not match:
                raise TemplateError(f"unexpected {source[at:]!r}")
            self.tokens.append(match[0].strip())
            at = match.end()

    def take(self, *wanted: str) -> str | None:
        return self.tokens.pop(0) if self.tokens and self.tokens[0] in wanted else None

    def parse(self) -> Node:
        node = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]!r}")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.take("or"):
            node = ("or", node, self.both())
        return node

    def both(self) -> Node:
        node = self.compared()
        while self.take("and"):
            node = ("and", node, self.compared())
        return node

    def compared(self) -> Node:
        if self.take("not"):
            return ("not", self.compared())
        node = self.joined()
        sign = self.take("==", "!=")
        return (sign, node, self.joined()) if sign else node

    def joined(self) -> Node:
        node = self.filtered()
        while self.take("+"):
            node = ("+", node, self.filtered())
        return node

    def filtered(self) -> Node:
        if self.take("("):
            node = self.either()
            if not self.take(")"):
                raise TemplateError("missing )")
        elif not self.tokens:
            raise TemplateError("an expression ends too early")
        else:
            token = self.tokens.pop(0)
            if token[0] == "'":
                node = ("text", re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), token[1:-1]))
            elif token in FIELDS:
                node = ("field", token)
            else:
                raise TemplateError(f"unknown name {token!r}")
        while self.take("|"):
            name = self.tokens.pop(0) if self.tokens else ""
            if name not in FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            node = ("filter", node, name)
        return node


def parse(template: str) -> Node:
    """The syntax tree of a template: ``("block", [nodes])``."""
    pieces = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", template, flags=re.S)
    top: list[Node] = []
    open_tags: list[tuple[str, list, Node]] = []
    into = top
    for piece in pieces:
        if piece.startswith("{{"):
            into.append(("write", _Expression(piece[2:-2]).parse()))
        elif not piece.startswith("{%"):
            if piece:
                into.append(("write", ("text", piece)))
        else:
            tag, _, rest = piece[2:-2].strip().partition(" ")
            if tag in ("for", "if", "generation"):
                if tag == "for" and (rest.split() != ["message", "in", "messages"] or any(t[0] == "for" for t in open_tags)):
                    raise TemplateError("only one 'for message in messages' at a time")
                node = (tag, _Expression(rest).parse() if tag == "if" else None, [], [])
                into.append(node)
                open_tags.append((tag, into, node))
                into = node[2]
            elif tag == "else" and open_tags and open_tags[-1][0] == "if":
                into = open_tags[-1][2][3]
            elif open_tags and tag == "end" + open_tags[-1][0]:
                into = open_tags.pop()[1]
            else:
                raise TemplateError(f"unexpected tag {tag!r}")
    if open_tags:
        raise TemplateError(f"missing end{open_tags[-1][0]}")
    return ("block", top)


def fold(node: Node) -> Node:
    """The expression with every part that depends on no field computed."""
    if node[0] in ("text", "field"):
        return node
    parts = [fold(part) if isinstance(part, tuple) else part for part in node[1:]]
    folded = (node[0], *parts)
    if all(not isinstance(part, tuple) or part[0] == "text" for part in parts):
        return ("text", _value(folded)({}))
    return folded


def _value(node: Node) -> Callable[[dict], object]:
    """A closure that computes an expression from the fields of one turn."""
    kind = node[0]
    if kind == "text":
        return lambda env: node[1]
    if kind == "field":
        return lambda env: env[node[1]]
    one = _value(node[1])
    if kind == "filter":
        change = FILTERS[node[2]]
        return lambda env: change(str(one(env)))
    if kind == "not":
        return lambda env: not one(env)
    two = _value(node[2])
    return {
        "or": lambda env: one(env) or two(env),
        "and": lambda env: one(env) and two(env),
        "==": lambda env: one(env) == two(env),
        "!=": lambda env: one(env) != two(env),
        "+": lambda env: str(one(env)) + str(two(env)),
    }[kind]


def _writer(nodes: list[Node], learned: bool = False) -> Callable[[dict, Iterable], Iterator[Piece]]:
    """A closure that writes a list of nodes; neighbouring constant texts are joined."""
    steps: list = []
    for node in nodes:
        if node[0] == "write":
            expression = fold(node[1])
            if expression[0] == "text" and steps and isinstance(steps[-1], str):
                steps[-1] += str(expression[1])
            else:
                steps.append(str(expression[1]) if expression[0] == "text" else _value(expression))
        elif node[0] == "generation":
            steps.append((None, _writer(node[2], True), None))
        elif node[0] == "if":
            test = fold(node[1])
            chosen = _writer(node[2], learned), _writer(node[3], learned)
            steps.append((None, chosen[not test[1]], None) if test[0] == "text" else (_value(test), *chosen))
        else:
            steps.append((_writer(node[2], learned),))

    def write(env: dict, turns: Iterable) -> Iterator[Piece]:
        for step in steps:
            if isinstance(step, str):
                yield step, learned
            elif callable(step):
                yield str(step(env)), learned
            elif len(step) == 1:
                for own in _with_loop(turns):
                    yield from step[0](own, ())
            else:
                test, then, other = step
                yield from (then if test is None or test(env) else other)(env, turns)

    return write


def _with_loop(turns: Iterable[tuple[str, str]]) -> Iterator[dict]:
    """The fields of each turn, looking one turn ahead."""
    turns, first = iter(turns), True
    turn = next(turns, None)
    while turn is not None:
        after = next(turns, None)
        yield {"message.role": turn[0], "message.text": turn[1], "loop.first": first, "loop.last": after is None}
        turn, first = after, False


def compile_template(template: str) -> Callable[[Iterable[tuple[str, str]]], Iterator[Piece]]:
    """A function from ``(role, text)`` turns to pieces of formatted text."""
    write = _writer(parse(template)[1])
    outside = {"message.role": "", "message.text": "", "loop.first": False, "loop.last": False}
    return lambda turns: write(outside, turns)


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """Format every conversation of ``conv_id``, ``turn``, ``role`` and ``text`` rows.

    Returns ``conv_id``, ``part``, ``text`` and ``loss``, an array of ``(start, length)`` in
    code points of ``text`` that the model learns.  A conversation is one row unless it
    is longer than ``PART_CHARS``; then its parts follow each other, each ending after a
    piece of text, so memory stays bounded whatever its length.

    Rows are taken by turn, equal turns by role and text, repeated rows as often as
    they occur.  Null roles and texts are empty; rows without a ``conv_id`` are one
    conversation.  Other columns are ignored.
    """
    compile_template(template)  # a faulty template fails here, not in the workers
    rows = turns.select(F.col("conv_id").cast("bigint"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        render = compile_template(template)
        every = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in (0, 2, 3))))
        for conv_id, own in groupby(every, lambda row: row[0]):
            part, pieces, spans, size = 0, [], [], 0
            for text, learned in render((role, text) for _, role, text in own):
                if size >= PART_CHARS:
                    yield conv_id, part, "".join(pieces), spans
                    part, pieces, spans, size = part + 1, [], [], 0
                if learned:
                    spans.append({"start": size, "length": len(text)})
                pieces.append(text)
                size += len(text)
            yield conv_id, part, "".join(pieces), spans

    ship_package(turns.sparkSession)
    return rows.mapInArrow(
        lambda batches: record_batches(parts(batches), PARTS, lambda row: len(row[2]) + 4096, PART_CHARS),
        "conv_id bigint, part int, text string, loss array<struct<start:bigint,length:bigint>>",
    )


_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def read_back(parts: DataFrame) -> DataFrame:
    """Turns and learned text of conversations formatted with ``CHAT_TEMPLATE``, as digests.

    ``parts`` is the result of ``format_conversations``, with each conversation's parts
    in order in one partition.  Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role,
    line feed, text and line feed for each turn), ``loss_chars``, ``loss_sha256`` (of all
    learned text, unescaped) and ``formatted_chars``.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        every = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in (0, 2, 3))))
        for conv_id, own in groupby(every, lambda row: row[0]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            rest = ""
            for _, text, spans in own:
                chars += len(text)
                for span in spans:
                    learned = unescape(text[span["start"] : span["start"] + span["length"]])
                    loss.update(learned.encode())
                    loss_chars += len(learned)
                rest, end = rest + text, 0
                for turn in _TURN.finditer(rest):
                    turns.update(f"{many_lines(unescape(turn[1]))}\n{unescape(turn[2])}\n".encode())
                    n_turns, end = n_turns + 1, turn.end()
                rest = rest[end:]
            yield conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    return parts.mapInArrow(
        lambda batches: record_batches(digests(batches), DIGESTS),
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )
