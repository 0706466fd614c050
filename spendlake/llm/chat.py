"""Conversations formatted as a prefix tree: turns that conversations share at their start are stored once.

Conversations are sorted by their turns, which is the depth-first order of the tree: each one shares with
the tree exactly what it shares with the conversation before it. Spark sorts them over all tasks; a task
then writes one shard, keeping only the current path, and adds just the turns that are new. Each row says
where its tokens lie in the shard, at which position they continue, and which earlier parts of the shard
are its ancestors, the only tokens before it that it may attend to. All counts are tokens.

The marks around turns are tokens of their own, the first two ids that the vocabulary leaves free, and read
as control strings. Where a text holds such a string (or one that other templates use), a backslash is put
behind its first character, and taken out again on reading.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm import byte_pairs

START, END = "<|turn|>", "<|end|>\n"
CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
SPAN_TYPE = "array<struct<start:bigint,length:bigint>>"
TURNS = "array<struct<role:string,text:string>>"


def escape(text: str) -> str:
    """The text without control strings."""
    return re.sub(rf"([<\[])(\\*){CONTROL}", r"\1\\\2", text)


def unescape(text: str) -> str:
    """The text that was escaped."""
    return re.sub(rf"([<\[])\\(\\*){CONTROL}", r"\1\2", text)


def marks(ranks_path: str) -> tuple[int, int]:
    """Ids of the tokens that open and close a turn."""
    free = max(byte_pairs.tokens(ranks_path)) + 1
    return free, free + 1


def _vocabulary(ranks_path: str | None) -> str:
    return ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _turns(ranks_path: str) -> Callable[[str, str], tuple[list[int], int, int]]:
    """Makes a turn's tokens, and where its text starts and ends in them."""
    encode = byte_pairs.encoder(ranks_path).encode
    opens, closes = marks(ranks_path)

    def turn(role: str, text: str) -> tuple[list[int], int, int]:
        head = encode(escape(role).replace("\\", "\\\\").replace("\n", "\\n") + "\n")
        body = encode(escape(text))
        begin = 1 + len(head) // 4
        return [opens, *np.frombuffer(head + body, "<u4").tolist(), closes], begin, begin + len(body) // 4

    return turn


def _intervals(parts: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Start and length of each stretch of adjoining parts."""
    out: list[dict[str, int]] = []
    for start, length in parts:
        if out and out[-1]["start"] + out[-1]["length"] == start:
            out[-1]["length"] += length
        else:
            out.append({"start": start, "length": length})
    return out


def _format(learned: str, ranks_path: str):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        format_turn = _turns(ranks_path)
        shard, end, number = TaskContext.get().partitionId(), 0, 0
        path: list[tuple[str, str, int, int]] = []  # role, text, place in the shard, length
        for batch in (b.slice(k, 200) for b in batches for k in range(0, b.num_rows, 200)):
            rows: list[dict] = []
            for name, turns in zip(batch.column("id").to_pylist(), batch.column("turns").to_pylist()):
                turns = [(t["role"], t["text"]) for t in turns]
                shared = 0
                while shared < min(len(path), len(turns)) and path[shared][:2] == turns[shared]:
                    shared += 1
                del path[shared:]
                position = sum(p[3] for p in path)
                row = {"conversation": name, "shard": shard, "number": number, "start": end, "position": position, "ancestors": _intervals([p[2:] for p in path])}
                tokens, loss = [], []
                for role, text in turns[shared:]:
                    formatted, begin, stop = format_turn(role, text)
                    if role == learned:
                        loss.append({"start": end - row["start"] + begin, "length": stop - begin})
                    tokens += formatted
                    path.append((role, text, end, len(formatted)))
                    end += len(formatted)
                number += 1
                rows.append(row | {"tokens": tokens, "loss": loss})
            yield _batch(rows)

    return work


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"conversation": pa.int64(), "shard": pa.int32(), "number": pa.int64(), "start": pa.int64(), "position": pa.int64(), "ancestors": SPANS, "tokens": pa.list_(pa.int32()), "loss": SPANS}
    return pa.RecordBatch.from_arrays([pa.array([r[name] for r in rows], kind) for name, kind in kinds.items()], list(kinds))


def format_conversations(conversations: DataFrame, learned: str = "assistant", ranks_path: str | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation, with the `tokens` that it adds to the prefix tree of its shard.

    `shard` and `number` give the order of the tokens; `start` is their place in the shard, `position` the
    position id of the first one (the others count on from it), `ancestors` the parts of the shard that they
    attend to beside each other, and `loss` the parts of `tokens` to learn from: what `learned` says.
    `ranks_path` is a byte-level vocabulary as ranks, byte_bpe_50k.tiktoken in TOKENIZER_DIR if not given. A
    turn shared by several conversations is learned once. Turns go by number, those of the same number by
    role and text; repeated rows are repeated turns. A null role or text is empty. Rows without a
    conversation id are one conversation.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = conversations.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    rows = rows.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    parts = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "path", "id").sortWithinPartitions("path", "id")
    return ordered.mapInArrow(_format(learned, _vocabulary(ranks_path)), f"conversation long, shard int, number long, start long, position long, ancestors {SPAN_TYPE}, tokens array<int>, loss {SPAN_TYPE}")


def _read(ranks_path: str):
    turn = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END), re.DOTALL)
    role_of = lambda name: unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], name))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = byte_pairs.tokens(ranks_path) | dict(zip(marks(ranks_path), (START.encode(), END.encode())))
        text_of = lambda tokens: b"".join(map(known.__getitem__, tokens)).decode()
        shard, path = None, []  # the parts of the current path: start, tokens, loss
        for batch in (b.slice(k, 200) for b in batches for k in range(0, b.num_rows, 200)):
            ids, texts, losses, sizes = [], [], [], []
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    shard, path = row["shard"], []
                path = [*_kept(path, row["ancestors"]), (row["start"], row["tokens"], row["loss"])]
                whole = "".join(text_of(tokens) for _, tokens, _ in path)
                ids.append(row["conversation"])
                texts.append([{"role": role_of(role), "text": unescape(text)} for role, text in turn.findall(whole)])
                losses.append([unescape(text_of(tokens[x["start"] : x["start"] + x["length"]])) for _, tokens, loss in path for x in loss])
                sizes.append(len(whole))
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, kind), pa.array(losses, pa.list_(pa.string())), pa.array(sizes, pa.int64())], ["conversation", "turns", "learned", "n_chars"])

    return work


def _kept(path: list[tuple], ancestors: list[dict]) -> list[tuple]:
    """What a row's ancestors cover of the path before it."""
    kept = []
    for start, tokens, loss in path:
        for a in ancestors:
            low, high = max(a["start"], start), min(a["start"] + a["length"], start + len(tokens))
            if low < high:
                inside = [{"start": x["start"] + start - low, "length": x["length"]} for x in loss if low <= start + x["start"] < high]
                kept.append((low, tokens[low - start : high - start], inside))
    return kept


def read_conversations(formatted: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Every conversation put together again from its shard: its `turns`, the texts under its loss mask in order
    (`learned`), and the length of its formatted text (`n_chars`). `ranks_path` is the vocabulary it was formatted with."""
    parts = int(formatted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = formatted.repartition(parts, "shard").sortWithinPartitions("shard", "number")
    return ordered.mapInArrow(_read(_vocabulary(ranks_path)), f"conversation long, turns {TURNS}, learned array<string>, n_chars long")
