"""Bring chat records of different layouts into one training template.

A record's nested field paths are hashed; the hash selects a declarative mapping that says where its
turns are.  The template marks every turn with control strings, and escapes whatever looks like
one inside a text, so that the texts can be read back exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from velotrace.shipping import ship_with_tasks

ship_with_tasks(__name__)

# A mapping lists turns as (role, path) or as (path of a list, path of the role, path of the text).
LAYOUTS = [
    [("role", "text", None)],
    [("role", "content", None)],
    [("user", "prompt"), ("assistant", "response")],
    [("user", "prompt"), ("assistant", "completion")],
    [("system", "system"), ("user", "prompt"), ("assistant", "response")],
    [("user", "question"), ("assistant", "answer")],
    [("user", "instruction"), ("assistant", "output")],
    [("user", "instruction"), ("user", "input"), ("assistant", "output")],
    [("messages", "role", "content")],
    [("conversations", "from", "value")],
    [("system", "system"), ("conversations", "from", "value")],
]
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant", "prompter": "user"}
ROLES_RENAMED_IN = {"conversations"}

OPEN, MIDDLE, CLOSE = "<|turn|>", "<|text|>", "<|end|>"
# The template's control strings and those of other common templates; a backslash may have been
# put after the first character already.
CONTROL = re.compile(r"(<|\[)(\\*)(?=\|[^|<>\n]{1,40}\|>|/?s>|/?INST\]|/?SYS>>|<SYS>>|</SYS>>)")
ESCAPED = re.compile(r"(<|\[)\\(\\*)(?=\|[^|<>\n]{1,40}\|>|/?s>|/?INST\]|/?SYS>>|<SYS>>|</SYS>>)")
TURN = re.compile(re.escape(OPEN) + r"(.*?)" + re.escape(MIDDLE) + r"(.*?)" + re.escape(CLOSE), re.S)


def field_paths(value, path: str = "") -> set[str]:
    """Paths of a record's fields; list elements count as one field."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{path}.{k}") for k, v in value.items())) or {path}
    if isinstance(value, list):
        return set().union(*(field_paths(v, path + "[]") for v in value)) or {path + "[]"}
    return {path}


def schema_fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _paths_of(layout: list[tuple]) -> set[str]:
    paths = set()
    for entry in layout:
        if len(entry) == 2:
            paths.add(f".{entry[1]}")
        elif entry[2] is None:
            paths |= {f".{entry[0]}", f".{entry[1]}"}
        else:
            paths |= {f".{entry[0]}[].{entry[1]}", f".{entry[0]}[].{entry[2]}"}
    return paths


MAPPINGS = {schema_fingerprint(_paths_of(layout)): layout for layout in LAYOUTS}


def turns_of(record: dict) -> list[tuple[str, str]] | None:
    """The (role, text) turns of a record, or None if no mapping fits its fields."""
    layout = MAPPINGS.get(schema_fingerprint(field_paths(record)))
    if layout is None:
        return None
    turns = []
    for entry in layout:
        if len(entry) == 2:
            turns.append((entry[0], record[entry[1]]))
        elif entry[2] is None:
            turns.append((record[entry[0]], record[entry[1]]))
        else:
            rename = ROLES if entry[0] in ROLES_RENAMED_IN else {}
            turns += [(rename.get(m[entry[1]], m[entry[1]]), m[entry[2]]) for m in record[entry[0]]]
    return [(_text(role), _text(text)) for role, text in turns]


def _text(value) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def escape(text: str) -> str:
    """Put one more backslash into everything that looks like a control string."""
    return CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def format_turn(role: str, text: str) -> str:
    return f"{OPEN}{escape(role)}{MIDDLE}{escape(text)}{CLOSE}"


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text, as they were before formatting."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def format_records(records: DataFrame, record: Column, order: list[str]) -> DataFrame:
    """One row per turn: conv_id, the ``order`` columns, part, role, formatted and loss spans.

    ``record`` is a JSON object as a string; a conversation may be one record or many, put in order
    by the ``order`` columns and, in a record, by ``part``.  A conversation's training text is its
    ``formatted`` column read in that order.  loss_start and loss_end (code points in
    ``formatted``) enclose an assistant's text and are null for other roles.  A record of unknown
    fields gives one row with null role and the record's fingerprint in ``unknown``, so that a
    mapping can be added; null, empty and broken records do so as well.
    """
    kept = ["conv_id", *order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, rows = [], []
            for i, value in enumerate(batch.column(len(kept)).to_pylist()):
                try:
                    found = json.loads(value or "null")
                except ValueError:
                    found = None
                turns = turns_of(found) if isinstance(found, dict) else None
                if turns is None:
                    at.append(i)
                    rows.append((0, None, None, None, None, schema_fingerprint(field_paths(found))))
                for part, (role, text) in enumerate(turns or ()):
                    whole = format_turn(role, text)
                    end = len(whole) - len(CLOSE)
                    mask = (end - len(escape(text)), end) if role == "assistant" else (None, None)
                    at.append(i)
                    rows.append((part, role, whole, *mask, None))
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            take = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*[c.take(take) for c in batch.columns[:-1]], *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                [*kept, "part", "role", "formatted", "loss_start", "loss_end", "unknown"],
            )

    schema = records.select(*kept).schema
    for name, kind in (("part", "integer"), ("role", "string"), ("formatted", "string"), ("loss_start", "long"), ("loss_end", "long"), ("unknown", "string")):
        schema = schema.add(name, kind)
    return records.select(*kept, record.alias("record")).mapInArrow(run, schema)


def digests(formatted: DataFrame, order: list[str]) -> DataFrame:
    """Per conversation, counts and SHA-256 digests of what its formatted text says when read back.

    Rows stream through in order, so a conversation of any length needs only the state of its
    hashes.  turns_sha256 covers role, line feed, text, line feed of each turn; loss_sha256 the
    unescaped texts under the loss mask.
    """
    id_type = to_arrow_type(formatted.schema["conv_id"].dataType)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state = None, None
        done: list[tuple] = []

        def close() -> None:
            n, turns, chars, loss, size = state
            done.append((conv, n, turns.hexdigest(), chars, loss.hexdigest(), size))

        def made() -> pa.RecordBatch:
            ids, *columns = zip(*done)
            return pa.RecordBatch.from_arrays([pa.array(ids, id_type), *map(pa.array, columns)], names)

        for batch in batches:
            for key, whole, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or key != conv:
                    if state:
                        close()
                    conv, state = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(whole):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                if start is not None:
                    text = unescape(whole[start:end])
                    state[2] += len(text)
                    state[3].update(text.encode())
                state[4] += len(whole)
            if done:
                yield made()
                done.clear()
        if state:
            close()
            yield made()

    rows = formatted.where("formatted is not null").repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", *order, "part", "role", "formatted")
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return rows.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(
        run, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
