"""Conversations of any known layout as training text with a loss mask.

The paths of a record's nested fields name its layout. Their hash selects a mapping from
``LAYOUTS``, an SQL expression that turns the record into canonical turns (role, text).
Fields that no layout knows are ignored, so extra columns change nothing.

``render`` writes turns as segments of text, each with or without loss:
``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break. Only texts of the
assistant carry loss. A control string inside a text gets one more backslash between ``<`` and
``|``, which ``read_turns`` takes away again, so any text survives and none can end a turn.

All of it is SQL expressions. One conversation is one row, as in every chat data set.

Defined cases: null texts and roles are empty; turns are ordered by turn, role and text, null
turns first; repeated rows are repeated turns; rows without a key are one conversation.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|br|>"

_SPEAKER = "case lower(m.from) when 'human' then 'user' when 'gpt' then 'assistant' else m.from end"
#: Field paths of each layout, and the expression that makes its turns.
LAYOUTS = {
    ("messages[].content", "messages[].role"):
        "transform(messages, m -> struct(m.role as role, m.content as text))",
    ("conversations[].from", "conversations[].value"):
        f"transform(conversations, m -> struct({_SPEAKER} as role, m.value as text))",
    ("prompt", "response"):
        "array(struct('user' as role, prompt as text), struct('assistant' as role, response as text))",
    ("instruction", "output"):
        "array(struct('user' as role, instruction as text), struct('assistant' as role, output as text))",
    ("input", "instruction", "output"):
        """array(struct('user' as role, concat_ws('\\n\\n', instruction, nullif(input, '')) as text),
                 struct('assistant' as role, output as text))""",
}


def field_paths(kind: T.DataType, path: str = "") -> list[str]:
    """The paths of all scalar fields; ``[]`` stands for the elements of an array."""
    if isinstance(kind, T.StructType):
        return [p for f in kind for p in field_paths(f.dataType, f"{path}.{f.name}" if path else f.name)]
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{path}[]")
    return [path]


def fingerprint(paths) -> str:
    known = {p for layout in LAYOUTS for p in layout}
    return hashlib.sha256("\n".join(sorted(set(paths) & known)).encode()).hexdigest()


def canonical_turns(records: DataFrame) -> DataFrame:
    """``records`` of one layout with their ``turns``."""
    mappings = {fingerprint(layout): turns for layout, turns in LAYOUTS.items()}
    found = mappings.get(fingerprint(field_paths(records.schema)))
    if found is None:
        raise ValueError(f"no layout has the fields {sorted(field_paths(records.schema))}")
    return records.withColumn("turns", F.expr(found))


def gather_rows(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """Conversations stored with one row for each turn (turn, role, text) as records."""
    turn = F.struct("turn", "role", F.col("text").alias("content"))
    ordered = F.sort_array(F.collect_list(turn))
    return rows.groupBy(key).agg(F.transform(ordered, lambda t: F.struct(t.role.alias("role"), t.content.alias("content"))).alias("messages"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def render(records: DataFrame) -> DataFrame:
    """``records`` (turns) with their ``segments``: pieces of the training text in order, each
    with its place in the loss mask. Joined without a gap they are the training text."""
    empty, no = F.lit(""), F.lit(False)

    def turn(t: Column) -> Column:
        role = F.coalesce(t["role"], empty)
        return F.array(
            _segment(F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(BREAK)), F.lit("\n")), no),
            _segment(escape(F.coalesce(t["text"], empty)), role == "assistant"),
            _segment(F.lit(f"{END}\n"), no))

    return records.withColumn("segments", F.flatten(F.transform("turns", turn)))


def training_text(segments: str = "segments") -> Column:
    return F.array_join(F.col(f"{segments}.text"), "")


def read_turns(text: Column) -> Column:
    """The turns that a training text holds."""
    def turn(piece: Column) -> Column:
        role = F.replace(F.substring_index(piece, "\n", 1), F.lit(BREAK), F.lit("\n"))
        said = F.regexp_replace(piece, r"^[^\n]*\n", "")
        return F.struct(unescape(role).alias("role"), unescape(said).alias("text"))

    pieces = F.split(text, r"<\|im_start\|>")
    return F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))),
                       lambda p: turn(F.regexp_replace(p, r"<\|im_end\|>\n\z", "")))


def format_conversations(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """Rows of turns as training text: ``key`` and ``segments``."""
    return render(canonical_turns(gather_rows(rows, key))).select(key, "segments")


def digests(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """What formatted conversations hold, read back from their text and loss mask."""
    said = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = F.filter("segments", lambda s: s["loss"])
    return (formatted.withColumn("text", training_text()).withColumn("read", read_turns(F.col("text")))
            .withColumn("learnt", F.array_join(F.transform(learnt, lambda s: unescape(s["text"])), ""))
            .select(key, F.size("read").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
                    F.length("learnt").cast("long").alias("loss_chars"),
                    F.sha2("learnt", 256).alias("loss_sha256"),
                    F.length("text").cast("long").alias("formatted_chars")))
