"""Chat conversations as prefix trees of tokens.

A turn is formatted as ``<|im_start|>role`` newline ``text<|im_end|>`` newline.
Conversations that begin with the same turns share them: sorted by their turns
they lie next to each other, and each one adds to the open sequence only the
turns in which it differs from the one before. The sequence thus holds a tree,
depth first. A turn's position ids go on from its parent's, and it attends to the
intervals of its ancestors.

Control marks inside texts are escaped by one more ``|``, so no text can end
its turn.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"

#: Ids after the vocabulary's own.
TURN, TURN_END = 50257, 50258
MARKS = {TURN: "<|im_start|>", TURN_END: "<|im_end|>\n"}

#: Tokens and conversations from which a tree goes on in a new sequence, with the
#: shared turns repeated at its head.
MOST_TOKENS, MOST_CONVERSATIONS = 65_536, 1_000

SEQUENCE = ("sequence_id long, ids array<int>, positions array<int>, loss array<boolean>, "
            "turns array<struct<start: int, end: int, parent: int>>, "
            "ancestors array<array<struct<start: int, end: int>>>, "
            "conversations array<struct<conv_id: long, turn: int>>")


def escaped(text: str) -> str:
    return re.sub(r"<(\|+)", r"<|\1", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\|(\|+)", r"<\1", text)


def escaped_role(role: str) -> str:
    """Also without line breaks, as one ends the role."""
    return escaped(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescaped_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role), flags=re.S)


class _Tree:
    """The open sequence."""

    def __init__(self) -> None:
        self.ids: list[int] = []
        self.positions: list[int] = []
        self.loss: list[bool] = []
        self.turns: list[tuple[int, int, int]] = []
        self.depths: list[int] = []
        self.ancestors: list[list[tuple[int, int]]] = []
        self.conversations: list[tuple[int | None, int]] = []

    def add(self, tokens: list[int], loss: list[bool], parent: int) -> int:
        """Append a turn below ``parent`` (-1: none) and return its number."""
        start, depth = len(self.ids), self.depths[parent] if parent >= 0 else 0
        above = list(self.ancestors[parent]) if parent >= 0 else []
        if parent >= 0:
            a, b, _ = self.turns[parent]
            if above and above[-1][1] == a:
                a = above.pop()[0]
            above.append((a, b))
        self.ids += tokens
        self.loss += loss
        self.positions += range(depth, depth + len(tokens))
        self.turns.append((start, len(self.ids), parent))
        self.depths.append(depth + len(tokens))
        self.ancestors.append(above)
        return len(self.turns) - 1

    def row(self, number: int) -> dict:
        span = ("start", "end")
        return {"sequence_id": number, "ids": self.ids, "positions": self.positions,
                "loss": self.loss,
                "turns": [dict(zip(("start", "end", "parent"), t)) for t in self.turns],
                "ancestors": [[dict(zip(span, x)) for x in above] for above in self.ancestors],
                "conversations": [{"conv_id": c, "turn": t} for c, t in self.conversations]}


def _arrow(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def prefix_trees(conversations: DataFrame, folder: str | None = None) -> DataFrame:
    """Format ``conversations`` (conv_id, turn, role, text; a row for each turn).

    Returns a row for each sequence: ids, positions, loss (true for assistants'
    texts), turns (their spans and parents), ancestors (for each turn, the
    intervals before it that it attends to) and conversations (conv_id and the
    number of its last turn).

    Turns go by turn number, equal ones by role and text, and nulls come first.
    Null roles and texts are empty; repeated rows are turns of their own; rows
    without a conv_id form one conversation. A conversation is worked on as a
    whole, while any number of conversations may share turns.
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    whole = (conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
             .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
             .withColumn("keys", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))))
    ordered = (whole.repartitionByRange("keys", "conv_id").sortWithinPartitions("keys", "conv_id")
               .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"]))
                       .alias("turns")))

    schema = _arrow(SEQUENCE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        number, tree = TaskContext.get().partitionId() << 36, _Tree()
        last: list[tuple[str, str]] = []
        branch: list[int] = []

        def tokens(role: str, text: str) -> tuple[list[int], list[bool]]:
            head, body = (x.ids for x in tokenizer.encode_batch_fast(
                [escaped_role(role) + "\n", escaped(text)], add_special_tokens=False))
            learn = role == "assistant"
            return ([TURN, *head, *body, TURN_END],
                    [False] * (1 + len(head)) + [learn] * len(body) + [False])

        for batch in batches:
            for conversation, turns in zip(*(c.to_pylist() for c in batch.columns)):
                turns = [tuple(t.values()) for t in turns]
                shared = 0
                while shared < min(len(turns), len(last)) and turns[shared] == last[shared]:
                    shared += 1
                if tree.ids and (not shared or len(tree.ids) >= MOST_TOKENS
                                 or len(tree.conversations) >= MOST_CONVERSATIONS):
                    yield pa.RecordBatch.from_pylist([tree.row(number)], schema=schema)
                    number, tree, shared = number + 1, _Tree(), 0
                branch = branch[:shared]
                for t in turns[shared:]:
                    branch.append(tree.add(*tokens(*t), branch[-1] if branch else -1))
                tree.conversations.append((conversation, branch[-1]))
                last = turns
        if tree.ids:
            yield pa.RecordBatch.from_pylist([tree.row(number)], schema=schema)

    return ordered.mapInArrow(run, SEQUENCE)


def read_back(sequences: DataFrame, folder: str | None = None) -> DataFrame:
    """The conversations in ``sequences``, from their tokens and intervals alone:
    conv_id, turns (role and text), learned (all text under the loss mask) and
    formatted (the conversation with its marks)."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)
    out = "conv_id long, turns array<struct<role: string, text: string>>, learned string, formatted string"

    schema = _arrow(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_file(path)
        for batch in batches:
            for row in batch.to_pylist():
                ids, loss = np.array(row["ids"]), np.array(row["loss"])
                rows, read = [], {}

                def turn(start: int, end: int) -> tuple[str, str, str]:
                    """Role, text and learned text of one turn, still escaped."""
                    if (start, end) not in read:
                        body, mask = ids[start + 1:end - 1], loss[start + 1:end - 1]
                        role, _, text = tokenizer.decode(body, skip_special_tokens=False).partition("\n")
                        read[start, end] = role, text, tokenizer.decode(
                            body[mask], skip_special_tokens=False)
                    return read[start, end]

                for conversation in row["conversations"]:
                    own = row["turns"][conversation["turn"]]
                    seen = [*row["ancestors"][conversation["turn"]], own]
                    at = np.concatenate([np.arange(s["start"], s["end"]) for s in seen])
                    starts, ends = at[ids[at] == TURN], at[ids[at] == TURN_END] + 1
                    parts = [turn(int(a), int(b)) for a, b in zip(starts, ends)]
                    rows.append({
                        "conv_id": conversation["conv_id"],
                        "turns": [{"role": unescaped_role(r), "text": unescaped(t)}
                                  for r, t, _ in parts],
                        "learned": "".join(unescaped(x) for _, _, x in parts),
                        "formatted": "".join(f"{MARKS[TURN]}{r}\n{t}{MARKS[TURN_END]}"
                                             for r, t, _ in parts)})
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return sequences.mapInArrow(run, out)
