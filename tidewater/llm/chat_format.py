"""Chat conversations as one marked text each, checked by reading it back.

A turn is written as ``[INST] role\\ntext [/INST]``, a turn of the trained
speaker as ``<s>role\\ntext</s>``.  :func:`parse` is a deterministic parser of
this grammar.  Each conversation is written plainly, parsed, and compared with
its source; turns that do not come back as they were get their control strings
escaped (one backslash after the opening bracket, taken away by the parser),
until the recovered turns equal the source.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from tidewater.session import ensure_session_defaults

TRAINED_ROLE = "assistant"
PROMPT, REPLY = ("[INST] ", " [/INST]"), ("<s>", "</s>")
_CONTROL = re.compile(r"([\[<])(\\*)(/?INST\]|/?s>)")
_TURN = re.compile(r"(?:\[INST\] |(<s>))([^\n]*)\n(.*?)(?(1)</s>| \[/INST\])", re.DOTALL)

Turn = tuple[str, str]


def escape(text: str) -> str:
    """Put one more backslash into every control string, escaped ones included."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Take one backslash out of every escaped control string."""
    return _CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def _role_name(role: str) -> str:
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def render(turns: list[Turn], escaped: list[bool]) -> tuple[str, list[int]]:
    """The marked text, and start and end of every trained text in it (code points)."""
    out, spans, at = [], [], 0
    for (role, text), guard in zip(turns, escaped):
        before, after = REPLY if role == TRAINED_ROLE else PROMPT
        head, body = f"{before}{_role_name(role)}\n", escape(text) if guard else text
        if role == TRAINED_ROLE:
            spans += [at + len(head), at + len(head) + len(body)]
        out += [head, body, after]
        at += len(head) + len(body) + len(after)
    return "".join(out), spans


def parse(marked: str) -> list[Turn] | None:
    """The turns of a marked text, or None if it is not one sequence of turns."""
    turns, at = [], 0
    while at < len(marked):
        m = _TURN.match(marked, at)
        if not m:
            return None
        role = re.sub(r"\\(.)", lambda c: "\n" if c[1] == "n" else c[1], m[2])
        turns.append((role, unescape(m[3])))
        at = m.end()
    return turns


def format_turns(turns: list[Turn]) -> tuple[str, list[int]]:
    """Write a conversation so that :func:`parse` gives back exactly ``turns``."""
    escaped = [False] * len(turns)
    marked, spans = render(turns, escaped)
    while parse(marked) != turns:
        wrong = [not guard and parse(render([turn], [False])[0]) != [turn] for turn, guard in zip(turns, escaped)]
        if not any(wrong):
            raise ValueError("a conversation cannot be written reversibly")
        escaped = [a or b for a, b in zip(escaped, wrong)]
        marked, spans = render(turns, escaped)
    return marked, spans


@F.arrow_udf(StructType([StructField("formatted", StringType()), StructField("loss_spans", ArrayType(IntegerType()))]))
def _format(conversations: pa.Array) -> pa.Array:
    done = [format_turns([(t["role"] or "", t["text"] or "") for t in turns]) for turns in conversations.to_pylist()]
    return pa.StructArray.from_arrays([pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.list_(pa.int32()))],
                                      ["formatted", "loss_spans"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and ``loss_spans`` (start, end, start, end and so on).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are
    ordered by ``turn``, then role and text; repeated rows are repeated turns.
    A NULL role or text is empty, a NULL turn comes first, and rows without a
    ``conv_id`` form one conversation.
    """
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("_turns"))
    return gathered.select("conv_id", _format("_turns").alias("_out")).select("conv_id", "_out.formatted", "_out.loss_spans")


_SUMMARY = [("n_turns", LongType()), ("turns_sha256", StringType()), ("loss_chars", LongType()), ("loss_sha256", StringType()), ("formatted_chars", LongType())]


@F.arrow_udf(StructType([StructField(*field) for field in _SUMMARY]))
def _summary(marked: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, span in zip(marked.to_pylist(), spans.to_pylist()):
        turns = parse(text)
        trained = "".join(unescape(text[a:b]) for a, b in zip(span[::2], span[1::2]))
        digest = hashlib.sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode()).hexdigest()
        rows.append((len(turns), digest, len(trained), hashlib.sha256(trained.encode()).hexdigest(), len(text)))
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], [name for name, _ in _SUMMARY])


def summarise_formatted(formatted: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, read back from their marked text."""
    return formatted.select("conv_id", _summary("formatted", "loss_spans").alias("_s")).select("conv_id", "_s.*")


def read_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The landed conversation turns."""
    ensure_session_defaults(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/conversations.parquet").select("conv_id", "turn", "role", "text")
