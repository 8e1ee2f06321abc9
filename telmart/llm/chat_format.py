"""Chat formatting that is proven by reading the result back.

A conversation is rendered as ``<|im_start|>role``, a line end, the text and ``<|im_end|>``
for each turn.  A deterministic parser then reads the rendered text.  While the turns it
recovers differ from the source, conflicting strings inside texts and roles are escaped by a
backslash after ``<``, one level deeper each time, and the rendering is repeated.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telmart.llm.text import in_pieces

START, END = "<|im_start|>", "<|im_end|>"
# What an escape must tell apart: a mark, or a mark that holds escapes already.
_MARK = re.compile(r"<(\\*)\|(im_start|im_end)\|>")
_ESCAPED = re.compile(r"<\\(\\*)\|(im_start|im_end)\|>")
_PLAIN_MARK = re.compile(r"<\|im_(?:start|end)\|>")
FORMATTED = "n_turns long, formatted string, loss_spans array<struct<start:int,end:int>>"
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_ROW = pa.struct([("n_turns", pa.int64()), ("formatted", pa.string()), ("loss_spans", pa.list_(_SPAN))])
_DIGEST = pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                     ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def escape(text: str) -> str:
    """The text without any mark; :func:`unescape` gives the text back."""
    return _MARK.sub(r"<\\\1|\2|>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|\2|>", text)


def _plain_role(role: str) -> str:
    """A role is one line; line ends and backslashes in it are written as escapes."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role(written: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(written))


def parse(formatted: str) -> list[tuple[str, str, int, int]] | None:
    """Role, text and the text's place for each turn; None if the whole isn't turns."""
    turns, at = [], 0
    while at < len(formatted):
        line = formatted.find("\n", at)
        close = _PLAIN_MARK.search(formatted, line)
        head = formatted[at + len(START):line]
        if (not formatted.startswith(START, at) or line < 0 or _PLAIN_MARK.search(head)
                or not close or not formatted.startswith(END + "\n", close.start())):
            return None
        turns.append((_role(head), unescape(formatted[line + 1:close.start()]), line + 1, close.start()))
        at = close.end() + 1
    return turns


def render(turns: list[tuple[str, str]]) -> str:
    """The formatted conversation, from which :func:`parse` recovers exactly ``turns``."""
    written = [(r.replace("\\", "\\\\").replace("\n", "\\n"), t) for r, t in turns]
    while True:
        formatted = "".join(f"{START}{r}\n{t}{END}\n" for r, t in written)
        read = parse(formatted)
        if read is not None and [(r, t) for r, t, _, _ in read] == turns:
            return formatted
        written = [(_plain_role(r), escape(t)) for r, t in turns]


def format_chats(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One formatted text for each conversation, with the places to train on.

    ``conversations`` has ``conv_id, turn, role, text`` by turn.  Returns ``conv_id, n_turns,
    formatted`` and ``loss_spans``, the code point ranges of the texts of ``trained_role``.  Turns are
    ordered by ``turn``, null first, then by role and text; repeated rows stay.  Null roles and texts
    are empty; a null ``conv_id`` is one conversation; other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                    F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def write(batches):
        for batch in in_pieces(batches):
            rows = []
            for turns in batch.column(1).to_pylist():
                formatted = render([(t["role"], t["text"]) for t in turns])
                spans = [{"start": s, "end": e} for r, _, s, e in parse(formatted) if r == trained_role]
                rows.append({"n_turns": len(turns), "formatted": formatted, "loss_spans": spans})
            yield pa.RecordBatch.from_arrays([batch.column(0), *pa.array(rows, _ROW).flatten()],
                                             ["conv_id", "n_turns", "formatted", "loss_spans"])

    key = conversations.schema["conv_id"].dataType.simpleString()
    return turns.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns")).mapInArrow(
        write, f"conv_id {key}, {FORMATTED}")


def digest_chats(formatted: DataFrame) -> DataFrame:
    """Digests of what a reader of the output of :func:`format_chats` recovers from it.

    Returns ``conv_id, n_turns, turns_sha256`` (role and text of each turn, a line end after
    each), ``loss_chars, loss_sha256`` (all text under the loss spans, unescaped and joined) and
    ``formatted_chars``.
    """
    def sha(parts) -> str:
        return hashlib.sha256("".join(parts).encode()).hexdigest()

    def read(batches):
        for batch in in_pieces(batches):
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns = parse(text)
                loss = [unescape(text[s["start"]:s["end"]]) for s in spans]
                rows.append({"n_turns": len(turns), "turns_sha256": sha(f"{r}\n{t}\n" for r, t, _, _ in turns),
                             "loss_chars": sum(map(len, loss)), "loss_sha256": sha(loss), "formatted_chars": len(text)})
            yield pa.RecordBatch.from_arrays([batch.column(0), *pa.array(rows, _DIGEST).flatten()],
                                             ["conv_id", *(f.name for f in _DIGEST)])

    key = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        read, f"conv_id {key}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
