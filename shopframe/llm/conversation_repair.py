"""Conversations repaired at the least cost: an optional system turn, then user and assistant in turn.

Turns can be blank, repeated, cut off or in the wrong order. Each turn is kept, given another role or deleted, and empty turns can be
inserted. What that costs and which of several equally cheap repairs is taken is decided by one number: its high digits are the
cost, its low digits the letters of the edits in order, each in a place of fixed width, with zeros after the last. The smallest
number is the cheapest repair, and among those the one whose letters come first, so a plain minimum over the ways
through the turns finds it.

The repair is worked out from a few bytes a turn. Texts pass through a task one after the other and are never held together.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.llm.batches import map_batches
from shopframe.session import new_run_dir

BLANK_CHARACTERS = " \t\n\x0b\x0c\r"
LETTERS = {"D": 1, "I": 2, "K": 3, "R": 4}    # delete, insert, keep, change the role
LETTER_BITS = 3
DELETE_COST, INSERT_COST, ROLE_COST, CUT_OFF_COST = 4, 3, 3, 3
#: The roles (by initial) that may follow each; "" is the start.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}


@functools.lru_cache(maxsize=100_000)
def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost of the cheapest repair and the letters of its edits.

    ``turns`` has a character for each turn: ``x`` if it must go, else the initial of its role (``-`` if it is none of s, u and a), in
    upper case if its text is cut off.
    """
    width = LETTER_BITS * (3 * len(turns) + 3)
    letters = (1 << width) - 1
    never = 1 << (width + 62)

    def then(letter: str, cost: int, rest: int) -> int:
        """The number of an edit followed by ``rest``, whose letters move on by one place."""
        return ((rest >> width) + cost << width) | LETTERS[letter] << width - LETTER_BITS | (rest & letters) >> LETTER_BITS

    def with_inserts(best: dict[str, int]) -> dict[str, int]:
        """More than two inserted turns in a row are never needed."""
        once = {state: min(best[state], *(then("I", INSERT_COST, best[role]) for role in FOLLOWERS[state] if role in ROLES)) for state in best}
        return {state: min(best[state], *(then("I", INSERT_COST, once[role]) for role in FOLLOWERS[state] if role in ROLES)) for state in best}

    best = with_inserts({state: 0 if state in ENDS else never for state in FOLLOWERS})
    for turn in reversed(turns):
        cut_off = CUT_OFF_COST if turn.isupper() else 0
        ways = {}
        for state, followers in FOLLOWERS.items():
            ways[state] = then("D", DELETE_COST, best[state])
            if turn != "x":
                for role in followers:
                    if role == turn.lower():
                        ways[state] = min(ways[state], then("K", cut_off, best[role]))
                    elif role in ROLES:
                        ways[state] = min(ways[state], then("R", ROLE_COST + cut_off, best[role]))
        best = with_inserts(ways)
    found = best[""]
    names = {code: letter for letter, code in LETTERS.items()}
    codes = (found >> place & (1 << LETTER_BITS) - 1 for place in range(width - LETTER_BITS, -1, -LETTER_BITS))
    return found >> width, "".join(names[code] for code in codes if code)


def _in_order(rows: DataFrame, *first: Column) -> DataFrame:
    """Each conversation's rows in one task, in order: by turn, nulls first, then by role and text."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.asc_nulls_first("turn"), "role", "text")


def _filled(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))


def repair_plans(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation (rows conv_id, turn, role, text) and its cheapest repair.

    Returns conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate and truncated (turns by their first
    fault), illegal (neighbours whose roles may not follow each other), cost and audit, the letters of the edits.
    Blank turns and those whose role and text came before must go. Null texts are blank; null and unknown roles cannot be kept. Turns
    with equal numbers are taken by role, then by text. A task holds some bytes for each turn of one conversation, and the time for a
    conversation grows with the square of its turns, slowly: each of its numbers has a few bits for every turn.
    """
    end = F.rtrim("text", F.lit(BLANK_CHARACTERS))
    initial = F.substring("role", 1, 1)
    rows = _in_order(_filled(turns)).select(
        "conv_id", "turn", F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("kind"), (end == "").alias("blank"),
        (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("cut_off"), F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256).alias("content"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def plan(found: list[tuple]) -> tuple:
        numbers = {turn for turn, *_ in found if turn is not None}
        seen, signs = set(), []
        faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        for _, kind, blank, cut_off, content in found:
            fault = "blank" if blank else "duplicate" if content in seen else "truncated" if cut_off else None
            seen.add(content)
            if fault:
                faults[fault] += 1
            signs.append("x" if fault in ("blank", "duplicate") else kind.upper() if fault else kind)
        kinds = [kind for _, kind, *_ in found]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(kinds, kinds[1:]))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        return gaps, *faults.values(), illegal, *cheapest_repair("".join(signs))

    def plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, found, kind = None, [], None

        def table(done: list[tuple]) -> pa.RecordBatch:
            types = [kind, *[pa.int64()] * len(counts), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done), types)], ["conv_id", *counts, "audit"])

        for batch in batches:
            done, kind = [], batch.column(0).type
            for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if found and conv_id != conv:
                    done.append((conv, *plan(found)))
                    found = []
                conv = conv_id
                found.append(row)
            if done:
                yield table(done)
        if found:
            yield table([(conv, *plan(found))])

    conv_type = turns.schema["conv_id"].dataType.simpleString()
    return map_batches(rows, plans, f"conv_id {conv_type}, {', '.join(f'{name} bigint' for name in counts)}, audit string")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of each conversation after its repair: conv_id, position (from 0), turn (null if inserted), role and text.

    ``plans`` is what ``repair_plans`` returned for the same turns. A conversation's turns lie in one partition in order, also where more
    conversations share it. One without turns left gives no row.
    """
    rows = _filled(turns).withColumn("audit", F.lit(None).cast("string"))
    rows = _in_order(rows.unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True), F.col("audit").isNull())
    names = ["conv_id", "position", "turn", "role", "text"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state, position = "", 0, "", 0
        for batch in batches:
            done: list[tuple] = []
            for conv, turn, role, text, plan in zip(*(column.to_pylist() for column in batch.columns)):
                if plan is not None:
                    audit, at, state, position = plan, 0, "", 0
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        state = role[:1] if edit == "K" else FOLLOWERS[state][-1]
                        done.append((conv, position, turn, role if edit == "K" else ROLES[state], text))
                        position += 1
                while audit[at:at + 1] == "I":
                    state = FOLLOWERS[state][-1]
                    done.append((conv, position, None, ROLES[state], ""))
                    at, position = at + 1, position + 1
            if done:
                types = [batch.column(0).type, pa.int64(), pa.int64(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done), types)], names)

    conv_type = turns.schema["conv_id"].dataType.simpleString()
    return map_batches(rows.select("conv_id", "turn", "role", "text", "audit"), repair,
                       f"conv_id {conv_type}, position bigint, turn bigint, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and sha256 (hexadecimal) of each conversation's lines ``role:text``, for turns as ``repaired_turns`` returns them."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, running = None, None
        for batch in batches:
            done = []
            for conv_id, position, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if position == 0:
                    if running:
                        done.append((conv, running.hexdigest()))
                    conv, running = conv_id, hashlib.sha256()
                running.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done), (batch.column(0).type, pa.string()))], ["conv_id", "sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([conv], batch.column(0).type), pa.array([running.hexdigest()])], ["conv_id", "sha256"])

    conv_type = repaired.schema["conv_id"].dataType.simpleString()
    return map_batches(repaired.select("conv_id", "position", "role", "text"), digest, f"conv_id {conv_type}, sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """The plan of each conversation with ``repaired_sha256``, the digest of its repaired turns (of nothing, if none are left)."""
    spark, folder = turns.sparkSession, new_run_dir(turns.sparkSession, "conversations")
    repair_plans(turns).write.parquet(f"{folder}/plans")
    plans = spark.read.parquet(f"{folder}/plans")
    digests = conversation_digests(repaired_turns(turns, plans)).withColumnRenamed("conv_id", "_conv_id")
    return (plans.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv_id")), "left")
            .select(*plans.columns, F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256")))
