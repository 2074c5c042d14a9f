"""One chat format for conversations from differently built tables.

Training conversations come as lists of messages, as instruction and output, as
prompt and completion, or with a row for each turn. Each layout is declared once,
by the nested fields that it has and how turns follow from them. A record's
fields are hashed, and the hash selects its layout; a table in which all records
have the same layout is recognised by its schema alone.

Each turn is then written between control strings. Where a text itself holds a
control string, a backslash is put after that string's first character, so a text
can never end its turn, and reading the format gives back the exact text. The loss
mask covers what the assistant says.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Layout(NamedTuple):
    """How turns follow from a record. ``turns`` pairs a role with the fields
    whose texts make up its turn. In place of a role, ``@field`` names the field
    that holds it; fields of a list (``messages[].content``) give a turn each."""

    name: str
    turns: list[tuple[str, tuple[str, ...]]]
    optional: tuple[str, ...] = ()

    def fields(self) -> set[str]:
        return {f for role, texts in self.turns for f in (role[1:] if role[0] == "@" else "", *texts) if f}


LAYOUTS = [
    Layout("messages", [("@messages[].role", ("messages[].content",))]),
    Layout("conversations", [("system", ("system",)), ("@conversations[].from", ("conversations[].value",))], ("system",)),
    Layout("instruction", [("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))], ("system", "input")),
    Layout("prompt and completion", [("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",))], ("system",)),
    Layout("prompt and response", [("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))], ("system",)),
    Layout("question and answer", [("user", ("question",)), ("assistant", ("answer",))]),
    Layout("turn", [("@role", ("text",))]),
]

# Other names of the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(schema: T.DataType, before: str = "") -> set[str]:
    """Paths of all fields that hold plain values; ``[]`` marks a list."""
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, f"{before}[]")
    if isinstance(schema, T.StructType):
        return {p for f in schema.fields for p in field_paths(f.dataType, f"{before}.{f.name}" if before else f.name)}
    return {before}


def fingerprint(paths: set[str]) -> str:
    """Hash of a set of field paths."""
    return hashlib.md5(",".join(sorted(paths)).encode()).hexdigest()


def _fingerprints(layout: Layout) -> list[str]:
    """Hashes of the layout's fields with any of the optional ones left out."""
    left_out = (set(c) for n in range(len(layout.optional) + 1) for c in combinations(layout.optional, n))
    return [fingerprint(layout.fields() - out) for out in left_out]


def _field(path: str) -> Column:
    return reduce(lambda value, name: value.getField(name), path.split(".")[1:], F.col(f"`{path.split('.')[0]}`"))


def _is_set(path: str) -> Column:
    if "[]." not in path:
        return _field(path).isNotNull()
    items, name = path.split("[].")
    return F.coalesce(F.exists(_field(items), lambda x: x.getField(name).isNotNull()), F.lit(False))


def _role(name: Column) -> Column:
    known = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    return F.coalesce(known[F.lower(name)], name)


_TURNS = "array<struct<role:string,text:string>>"


def _list_turns(role: str, text: str) -> Column:
    (items, text), role = text.split("[]."), role.split("[].")[1]
    turns = F.transform(_field(items), lambda x: F.struct(_role(x.getField(role)).alias("role"), x.getField(text).cast("string").alias("text")))
    return F.coalesce(turns.cast(_TURNS), F.array().cast(_TURNS))


def _turns(layout: Layout, paths: set[str]) -> Column:
    """The record's turns, as far as the table has their fields."""
    found = []
    for role, texts in layout.turns:
        texts = [t for t in texts if t in paths]
        if not texts:
            continue
        if "[]." in texts[0]:
            found.append(_list_turns(role, texts[0]))
            continue
        text = F.concat_ws("\n\n", *(_field(t).cast("string") for t in texts))
        turn = F.array(F.struct((_role(_field(role[1:])) if role[0] == "@" else F.lit(role)).alias("role"), text.alias("text"))).cast(_TURNS)
        left_out = F.lit(role[0] != "@") & F.coalesce(*(_field(t).cast("string") for t in texts)).isNull()
        found.append(F.when(left_out, F.array().cast(_TURNS)).otherwise(turn))
    return F.concat(*found)


def canonical_turns(records: DataFrame, key: str, order: str | None = None, layouts: list[Layout] = LAYOUTS) -> DataFrame:
    """Turn records of any declared layout into rows of one form.

    ``key`` names the conversation; where it has several records, ``order`` gives
    their order. A table whose schema fits a layout has it in every row. In other
    tables, such as a union of several, the fields that are not null in a record
    decide. Fields that no layout names play no part.

    Returns conversation, record_order, layout, position (of the turn in its
    record), role and text. A record of no known layout gives one row in which all
    from layout on is null. A null text stays null in layouts that name its role
    by a field; missing parts of the others give no turn.
    """
    paths = field_paths(records.schema) & set().union(*(x.fields() for x in layouts))
    own = fingerprint(paths)
    whole = [x for x in layouts if own in _fingerprints(x)]
    if whole:
        layout, turns = F.lit(whole[0].name), _turns(whole[0], paths)
    else:
        found = F.md5(F.concat_ws(",", *(F.when(_is_set(p), F.lit(p)) for p in sorted(paths))).cast("binary"))
        layout, turns = F.lit(None).cast("string"), F.lit(None).cast(_TURNS)
        for x in layouts:
            if x.fields() - set(x.optional) <= paths:
                fits = found.isin(_fingerprints(x))
                layout, turns = F.when(fits, F.lit(x.name)).otherwise(layout), F.when(fits, _turns(x, paths)).otherwise(turns)
    rows = records.select(F.col(f"`{key}`").alias("conversation"), (F.col(f"`{order}`") if order else F.lit(0)).cast("long").alias("record_order"), layout.alias("layout"), turns.alias("_turns"))
    rows = rows.select("conversation", "record_order", "layout", F.posexplode_outer("_turns").alias("position", "_turn"))
    return rows.select("conversation", "record_order", "layout", "position", "_turn.role", "_turn.text")


class Template:
    """A turn is written as start, role, middle, text, end. ``others`` are further
    strings that must not occur as such in a text, because a tokenizer reads them
    as control tokens."""

    def __init__(self, start: str = "<|start|>", middle: str = "<|text|>", end: str = "<|end|>", others: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")):
        self.start, self.middle, self.end = start, middle, end
        controls = sorted({start, middle, end, *others}, key=lambda c: (-len(c), c))
        for a in controls:
            if len(a) < 2 or "\\" in a:
                raise ValueError(f"a control string needs two characters and no backslash: {a!r}")
            for b in controls:
                if any(a[i:].startswith(b) or b.startswith(a[i:]) for i in range(1, len(a))):
                    raise ValueError(f"control strings may not overlap: {a!r}, {b!r}")
        quoted = [(re.sub(r"(\W)", r"\\\1", c[0]), re.sub(r"(\W)", r"\\\1", c[1:])) for c in controls]
        # The first character of a control string that follows, with any backslashes in between.
        self.inside = "|".join(f"{first}(?=\\\\*{rest})" for first, rest in quoted)
        self.escaped = re.compile("(" + "|".join(f"{first}(?=\\\\+{rest})" for first, rest in quoted) + r")\\")
        self.turn = re.compile(f"{re.escape(start)}(.*?){re.escape(middle)}(.*?){re.escape(end)}", re.DOTALL)

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, f"({self.inside})", r"$1\\")

    def unescape(self, text: str) -> str:
        return self.escaped.sub(r"\1", text)

    def read(self, formatted: str) -> list[tuple[str, str]]:
        """Roles and texts of formatted turns, as they were before."""
        return [(self.unescape(role), self.unescape(text)) for role, text in self.turn.findall(formatted)]


def format_turns(turns: DataFrame, template: Template = Template(), learn: str = "assistant") -> DataFrame:
    """Write canonical turns in the template's format.

    Adds formatted, loss_from and loss_to: the characters of formatted that the
    loss mask covers (end exclusive), null for other roles than ``learn``. A
    conversation is its formatted turns one after another, in the order of
    record_order and position. Null roles and texts are empty; a row without a
    position (unknown layout) gets null.
    """
    role, text = (template.escape(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    head = F.concat(F.lit(template.start), "_role", F.lit(template.middle))
    rows = turns.withColumns({"_role": role, "_text": text})
    known, learnt = F.col("position").isNotNull(), F.col("role") == learn
    rows = rows.withColumns(
        {
            "formatted": F.when(known, F.concat(head, "_text", F.lit(template.end))),
            "loss_from": F.when(learnt, F.char_length(head)),
            "loss_to": F.when(learnt, F.char_length(head) + F.char_length("_text")),
        }
    )
    return rows.drop("_role", "_text")


def _digest(template: Template):
    """Read formatted turns back, one conversation after another. Only sums and
    hash states are held, however long a conversation is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conversation", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current, state, started = None, None, False

        def close(values: list, kind: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*values)) if values else [[]] * len(names)
            kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for rows in batches:
            kind, done = rows.schema.field("conversation").type, []
            for key, formatted, low, high in zip(*(rows.column(c).to_pylist() for c in ("conversation", "formatted", "loss_from", "loss_to"))):
                if not started or key != current:
                    if started:
                        done.append((current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))
                    current, state, started = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0], True
                formatted = formatted or ""
                for role, text in template.read(formatted):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                learnt = template.unescape(formatted[low:high]) if low is not None else ""
                state[2] += len(learnt)
                state[3].update(learnt.encode())
                state[4] += len(formatted)
            yield close(done, kind)
        if started:
            yield close([(current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])], kind)

    return run


def summarise_chats(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Per conversation, what its formatted turns say when they are read back.

    Returns conversation, n_turns, turns_sha256 (of role, line feed, text, line
    feed for each turn), loss_chars and loss_sha256 (of all text under the loss
    mask) and formatted_chars. A null record_order comes last; turns with the same
    order follow their formatted text. Null is a conversation like any other.
    """
    order = ["conversation", F.col("record_order").asc_nulls_last(), "position", "formatted"]
    rows = formatted.repartition("conversation").sortWithinPartitions(*order).select("conversation", "formatted", "loss_from", "loss_to")
    kind = formatted.schema["conversation"].dataType.simpleString()
    return rows.mapInArrow(_digest(template), f"conversation {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
