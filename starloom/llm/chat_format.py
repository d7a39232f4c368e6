"""Format conversations as training text, with the spans that a model should learn to write.

Control strings mark the turns. Where a text holds one itself, it is escaped, so
no text can end its turn or begin another, and reading the formatted text gives
back every turn as it was.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.templates import compile_template

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
CHAT_TEMPLATE = (
    "{% for turn in turns %}<|im_start|>{{ turn.role | name }}\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}<|im_end|>\n"
    "{% endfor %}{% if add_generation_prompt %}<|im_start|>assistant\n{% endif %}"
)
# A conversation longer than this is handed on in several parts.
PART_CHARS = 1 << 20

# One row of a part: conversation, number of the part, text, and spans (start, end) under the loss mask.
Part = tuple[object, int, str, list[tuple[int, int]]]


def escape(text: str | None) -> str:
    """Put a backslash into every ``<|``, and one more where backslashes already stand there."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text or "")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_name(name: str | None) -> str:
    """``escape`` for a text that has to stay on one line."""
    return escape((name or "").replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_name(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


def _turns(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, dict]]:
    for batch in batches:
        for conversation, role, text in zip(*[c.to_pylist() for c in batch.columns]):
            yield conversation, {"role": role, "text": text}


def formatted_parts(batches: Iterable[pa.RecordBatch], render) -> Iterator[Part]:
    """Render conversations whose turns follow each other. Parts are cut between pieces of the template, outside the mask."""
    for conversation, turns in groupby(_turns(batches), itemgetter(0)):
        number, size, pieces, spans = 0, 0, [], []
        for text, marked in render({"turns": map(itemgetter(1), turns)}):
            if size >= PART_CHARS and not marked:
                yield conversation, number, "".join(pieces), spans
                number, size, pieces, spans = number + 1, 0, [], []
            if marked and text:
                if spans and spans[-1][1] == size:
                    spans[-1] = (spans[-1][0], size + len(text))
                else:
                    spans.append((size, size + len(text)))
            pieces.append(text)
            size += len(text)
        yield conversation, number, "".join(pieces), spans


def read_turns(texts: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of a conversation formatted by ``CHAT_TEMPLATE``, given in parts."""
    rest = ""
    for text in texts:
        rest, at = rest + text, 0
        while (end := rest.find(TURN_END, at)) >= 0:
            header = rest.index("\n", at)
            yield unescape_name(rest[at + len(TURN_START) : header]), unescape(rest[header + 1 : end])
            at = end + len(TURN_END)
        rest = rest[at:]


def _renderer(template: str, add_generation_prompt: bool):
    return compile_template(template, {"escape": escape, "name": escape_name}, {"add_generation_prompt": add_generation_prompt})


def _in_order(turns: DataFrame) -> DataFrame:
    """Conversations side by side, turns in order; equal turn numbers by role and text."""
    rows = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    return rows.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE, add_generation_prompt: bool = False) -> DataFrame:
    """The text of every conversation: ``conv_id``, ``part``, ``text`` and the ``spans`` under the loss mask.

    ``turns`` has one row for each turn, with ``conv_id``, ``turn``, ``role`` and
    ``text``. A conversation is one part unless it is very long; its parts follow
    each other without a gap. A NULL role or text counts as empty, a NULL turn
    comes first, rows with a NULL ``conv_id`` form one conversation, and repeated rows
    are turns of their own. Other columns play no part.
    """
    render = _renderer(template, add_generation_prompt)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, numbers, texts, spans in _grouped(formatted_parts(batches, render)):
            spans = pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], kind)
            yield pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(numbers, pa.int32()), pa.array(texts, pa.string()), spans],
                                             ["conv_id", "part", "text", "spans"])

    rows = _in_order(turns)
    id_name, id_type = _id_types(rows)
    return rows.mapInArrow(write, f"conv_id {id_name}, part int, text string, spans array<struct<start:int,end:int>>")


def _id_types(rows: DataFrame) -> tuple[str, pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_type

    kind = rows.schema["conv_id"].dataType
    return kind.simpleString(), to_arrow_type(kind)


def _grouped(rows: Iterable[tuple], most: int = 2000) -> Iterator[list[tuple]]:
    """Columns of up to ``most`` rows, or fewer long ones."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[2]) if isinstance(row[2], str) else 0
        if len(held) >= most or size > 8 * PART_CHARS:
            yield list(zip(*held))
            held, size = [], 0
    if held:
        yield list(zip(*held))


def _digest(parts: Iterable[Part]) -> tuple[int, str, int, str, int]:
    """What a formatted conversation holds, read from its parts one after the other."""
    turns, loss = hashlib.sha256(), hashlib.sha256()
    count = loss_chars = chars = 0

    def texts() -> Iterator[str]:
        nonlocal loss_chars, chars
        for _, _, text, spans in parts:
            chars += len(text)
            for a, b in spans:
                learned = unescape(text[a:b])
                loss_chars += len(learned)
                loss.update(learned.encode())
            yield text

    for role, text in read_turns(texts()):
        count += 1
        turns.update(f"{role}\n{text}\n".encode())
    return count, turns.hexdigest(), loss_chars, loss.hexdigest(), chars


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as ``format_conversations`` does, read the result back, and digest it.

    One row for each: ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of
    every turn, a line feed after each), ``loss_chars`` and ``loss_sha256`` (all
    text under the loss mask), ``formatted_chars``.
    """
    render = _renderer(CHAT_TEMPLATE, False)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((i, *_digest(parts)) for i, parts in groupby(formatted_parts(batches, render), itemgetter(0)))
        for columns in _grouped(found):
            types = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    rows = _in_order(turns)
    id_name, id_type = _id_types(rows)
    return rows.mapInArrow(
        read, f"conv_id {id_name}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
