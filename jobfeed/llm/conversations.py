"""Repair of damaged conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn and then user and
assistant in turn, the assistant last.  Each turn is kept, given the role that
fits, or deleted, and empty turns may be inserted.  A Viterbi search over four
states (nothing yet, after system, after user, after assistant) finds the
cheapest edits: costs run backwards over the turns, then the edits are traced
forwards.

Conversations of any length are searched in parallel.  Turns are sorted over
the cluster, and a conversation that is long, or lies at the edge of a
partition, is cut into pieces.  Each piece starts from assumed costs behind it.
Pieces whose neighbour then reports other costs are run again, but only until
old and new costs differ by a constant, from where nothing can change any more.
The states in front of the pieces settle in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b, sha256
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from jobfeed.session import scratch_path

WHITE_SPACE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# States: 0 nothing yet, 1 after system, 2 after user, 3 after assistant.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
FITTING = ("user", "user", "assistant", "user")  # the role of an inserted or rewritten turn, by state
AFTER_FITTING = (2, 2, 3, 2)
FIRST_STATE = 0
END_COSTS = [0, 2 * INSERT, INSERT, 0]

# A turn's code: x for one that has to go, else its role's initial (o for other roles), in upper case if truncated.
MUST_GO = "x"

Costs = tuple[int, ...]


# ------------------------------------------------------------- the search

def _edits(code: str, behind: Costs, state: int) -> list[tuple[int, str, int]]:
    """Total cost, letter and next state of what can be done with a turn, without insertions."""
    found = [(DELETE + behind[state], "D", state)]
    if code != MUST_GO:
        extra = TRUNCATED if code.isupper() else 0
        kept = NEXT.get((state, code.lower()))
        if kept is not None:
            found.append((extra + behind[kept], "K", kept))
        found.append((extra + REROLE + behind[AFTER_FITTING[state]], "R", AFTER_FITTING[state]))
    return found


@lru_cache(maxsize=None)
def _costs(code: str, behind: Costs) -> Costs:
    """The least cost from each state in front of a turn to the end, given that behind it."""
    costs = [min(_edits(code, behind, state))[0] for state in range(4)]
    for _ in range(3):  # insertions may follow each other
        costs = [min(c, INSERT + costs[AFTER_FITTING[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


@lru_cache(maxsize=None)
def costs_before(code: str, behind: Costs) -> Costs:
    """``_costs`` less their minimum; only a few different ones exist."""
    costs = _costs(code, behind)
    return tuple(c - min(costs) for c in costs)


@lru_cache(maxsize=None)
def best_edits(code: str, behind: Costs, state: int) -> tuple[str, int]:
    """The ASCII-least of the cheapest edits up to and with a turn, and the state after them."""
    costs, letters = _costs(code, behind), ""
    while True:
        choices = [(letter, after) for cost, letter, after in _edits(code, behind, state) if cost == costs[state]]
        if INSERT + costs[AFTER_FITTING[state]] == costs[state]:
            choices.append(("I", AFTER_FITTING[state]))
        letter, state = min(choices)
        letters += letter
        if letter != "I":
            return letters, state


def costs_in_front(codes: str, behind: Costs) -> Costs:
    for code in reversed(codes):
        behind = costs_before(code, behind)
    return behind


def corrected(codes: str, assumed: Costs, actual: Costs, front: Costs) -> Costs:
    """The costs in front of a piece that were ``front`` when ``assumed`` ones lay behind it.

    Both runs are followed only until they agree up to a constant.
    """
    for code in reversed(codes):
        if assumed == actual:
            return front
        assumed, actual = costs_before(code, assumed), costs_before(code, actual)
    return actual


def trace(codes: str, behind: Costs, state: int) -> tuple[list[str], int]:
    """The edits up to and with each turn, and the state after the last."""
    costs = [behind]
    for code in reversed(codes[1:]):
        costs.append(costs_before(code, costs[-1]))
    edits = []
    for code in codes:
        letters, state = best_edits(code, costs.pop(), state)
        edits.append(letters)
    return edits, state


def repaired(codes: str, turns: list[dict], behind: Costs, state: int, last: bool) -> tuple[str, int, list[dict]]:
    """Edits, their cost and the repaired turns of a piece; the ``last`` one is also brought to a proper end."""
    edits, cost, out = [], 0, []

    def insert():
        nonlocal state, cost
        out.append({"role": FITTING[state], "text": ""})
        state, cost = AFTER_FITTING[state], cost + INSERT

    for code, turn, letters in zip(codes, turns, trace(codes, behind, state)[0]):
        for _ in letters[:-1]:
            insert()
        edits.append(letters)
        if letters[-1] == "D":
            cost += DELETE
            continue
        cost += TRUNCATED if code.isupper() else 0
        if letters[-1] == "R":
            turn = {"role": FITTING[state], "text": turn["text"]}
            state, cost = AFTER_FITTING[state], cost + REROLE
        else:
            state = NEXT[state, code.lower()]
        out.append(turn)
    while last and state in (1, 2):
        insert()
        edits.append("I")
    return "".join(edits), cost, out


# ------------------------------------------------------- turns into pieces

# ``piece`` orders the pieces of a conversation.  ``turns`` are the repaired ones, with ``edits`` and ``cost``, once a
# piece is finished.  The other columns describe the turns as they came, for their sum over pieces.
_SUMMARY = ("piece long, whole boolean, blank long, duplicate long, truncated long, illegal long, first_initial string, last_initial string, "
            "first_turn long, last_turn long, distinct_turns long")
_RESULT = "edits string, cost long, turns array<struct<role: string, text: string>>"
_OPEN = "codes string, digests array<binary>"


def sound_pair(first: str, second: str) -> bool:
    return first + second in ("su", "ua", "au")


class Piece:
    """Turns of one conversation in order, examined as they come."""

    def __init__(self, conversation: object, starts: bool):
        self.conversation, self.starts = conversation, starts  # ``starts``: nothing of the conversation comes before
        self.codes: list[str] = []
        self.turns: list[dict] = []
        self.numbers: list[int] = []
        self.seen: set[tuple[str, str]] = set()
        self.chars = self.illegal = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)

    def add(self, number: int | None, role: str, text: str) -> None:
        end = text.rstrip(WHITE_SPACE)
        fault = "blank" if not end else "duplicate" if (role, text) in self.seen else "truncated" if end[-1] not in ".!?" else ""
        self.seen.add((role, text))
        code = role[:1] if role[:1] in ("s", "u", "a") else "o"
        if fault:
            self.faults[fault] += 1
            code = code.upper() if fault == "truncated" else MUST_GO
        if self.turns:
            self.illegal += not sound_pair(self.turns[-1]["role"][:1], role[:1])
        if number is not None and (not self.numbers or number != self.numbers[-1]):
            self.numbers.append(number)
        self.codes.append(code)
        self.turns.append({"role": role, "text": text})
        self.chars += len(text)

    def row(self, key: str, number: int, whole: bool) -> dict:
        codes = "".join(self.codes)
        row = {key: self.conversation, "piece": number, **self.faults, "illegal": self.illegal,
               "first_initial": self.turns[0]["role"][:1], "last_initial": self.turns[-1]["role"][:1],
               "first_turn": self.numbers[0] if self.numbers else None, "last_turn": self.numbers[-1] if self.numbers else None,
               "distinct_turns": len(self.numbers), "whole": whole}
        if whole:
            edits, cost, turns = repaired(codes, self.turns, tuple(END_COSTS), FIRST_STATE, True)
            return row | {"edits": edits, "cost": cost, "turns": turns}
        digests = [blake2b(f"{len(t['role'])}:{t['role']}{t['text']}".encode(), digest_size=16).digest() for t in self.turns]
        return row | {"codes": codes, "digests": digests, "turns": self.turns}


def batches_of(rows: Iterable[dict], schema: T.StructType, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about ``size`` characters of turns."""
    arrow, held, chars = to_arrow_schema(schema), [], 0
    for row in rows:
        held.append(row)
        chars += 100 + sum(len(t["text"]) + 20 for t in row["turns"])
        if chars > size:
            yield pa.RecordBatch.from_pylist(held, arrow)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, arrow)


def into_pieces(turns: DataFrame, key: str, piece_turns: int, piece_chars: int) -> DataFrame:
    """Sorted turns as pieces; those that are whole conversations are repaired at once."""
    schema = T.StructType([turns.schema[key], *T.StructType.fromDDL(f"{_SUMMARY}, {_RESULT}, {_OPEN}")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[dict]:
            number = TaskContext.get().partitionId() << 32
            piece = None
            for batch in batches:
                for conversation, turn, role, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
                    if piece is None or piece.conversation != conversation or len(piece.turns) >= piece_turns or piece.chars >= piece_chars:
                        if piece is not None:
                            ends = piece.conversation != conversation
                            yield piece.row(key, number, piece.starts and ends)
                            number += 1
                        # What a partition begins or ends with may go on in the next one.
                        piece = Piece(conversation, piece is not None and piece.conversation != conversation)
                    piece.add(turn, role, text)
            if piece is not None:
                yield piece.row(key, number, False)

        return batches_of(pieces(), schema)

    return turns.mapInArrow(run, schema)


# ------------------------------------------------- pieces that go together

def without_repeats(pieces: DataFrame, key: str) -> DataFrame:
    """Turns to delete in each piece because an earlier piece of the conversation has them: ``piece, repeats``."""
    own = pieces.select(key, "piece", F.explode(F.array_distinct("digests")).alias("digest"))
    firsts = (own.groupBy(key, "digest").agg(F.min("piece").alias("first"), F.max("piece").alias("last"))
              .where("first < last").drop("last").withColumnRenamed(key, "__key"))
    return (own.join(firsts.withColumnRenamed("digest", "__digest"),
                     (F.col(key) == F.col("__key")) & (F.col("digest") == F.col("__digest")) & (F.col("piece") > F.col("first")))
            .groupBy("piece").agg(F.collect_set("digest").alias("repeats")))


def settle(chain: DataFrame, key: str, given: str, made: str, neighbour: Callable, outermost: list[int],
           rerun: Callable[[str, Costs, Costs, Costs, Costs], Costs]) -> DataFrame:
    """Run pieces again until what each was ``given`` is what its neighbour has ``made``.

    ``chain`` has one small row for each piece.  ``rerun`` gets a piece's codes,
    what it was given, what it should have been given, what it made of it, and
    the costs behind it.
    """
    order = Window.partitionBy(key).orderBy("piece")
    outside = F.array(*map(F.lit, outermost)).cast("array<long>")
    schema = T.StructType([*chain.schema, T.StructField("moved", T.BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                actual, before = tuple(row.pop("actual")), tuple(row[made])
                row[made] = list(rerun(row["codes"], tuple(row[given]), actual, before, tuple(row["behind"])))
                row["moved"] = tuple(row[made]) != before
                row[given] = list(actual)
            yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))

    while True:
        actual = F.coalesce(neighbour(made).over(order), outside)
        again = chain.withColumn("actual", actual).mapInArrow(run, schema).checkpoint()
        chain = again.drop("moved")
        if again.where("moved").isEmpty():
            return chain


def joined_repairs(pieces: DataFrame, key: str) -> DataFrame:
    """The repair of conversations that lie in several pieces."""
    arrays = T.StructType.fromDDL("behind array<long>, front array<long>, entry array<long>, exit array<long>")
    light = T.StructType([pieces.schema[key], *T.StructType.fromDDL("piece long, codes string, faults array<long>"), *arrays])
    repeats = without_repeats(pieces, key)

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                gone, faults = set(row["repeats"] or ()), [0, 0]  # duplicates more, truncated ones less
                codes = list(row["codes"])
                for i, digest in enumerate(row["digests"] if gone else ()):
                    if digest in gone and codes[i] != MUST_GO:
                        faults[0] += 1
                        faults[1] += codes[i].isupper()
                        codes[i] = MUST_GO
                codes = "".join(codes)
                front = list(costs_in_front(codes, tuple(END_COSTS)))
                rows.append({key: row[key], "piece": row["piece"], "codes": codes, "faults": faults, "behind": END_COSTS,
                             "front": front, "entry": [-2], "exit": [-1]})
            yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(light))

    chain = (pieces.select(key, "piece", "codes", "digests").join(repeats, "piece", "left")
             .mapInArrow(resolve, light).checkpoint())
    chain = settle(chain, key, "behind", "front", F.lead, END_COSTS,
                   lambda codes, assumed, actual, front, _: corrected(codes, assumed, actual, front))

    def leave(codes: str, assumed: Costs, actual: Costs, left: Costs, behind: Costs) -> Costs:
        # A piece in front that hasn't run yet, marked by -1, is taken to end with an assistant's turn.
        return left if assumed == actual else (trace(codes, behind, actual[0] if actual[0] >= 0 else 3)[1],)

    chain = settle(chain, key, "entry", "exit", F.lag, [FIRST_STATE], leave)
    last = F.lead("piece").over(Window.partitionBy(key).orderBy("piece")).isNull()
    decided = chain.select("piece", F.col("codes").alias("final"), "faults", "behind", F.col("entry")[0].alias("entry"), last.alias("last"))
    schema = T.StructType([pieces.schema[key], *T.StructType.fromDDL(f"{_SUMMARY}, {_RESULT}")])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = batch.slice(i, 1).to_pylist()[0]
                    edits, cost, turns = repaired(row["final"], row["turns"], tuple(row["behind"]), row["entry"], row["last"])
                    row["duplicate"] += row["faults"][0]
                    row["truncated"] -= row["faults"][1]
                    yield {f.name: row[f.name] for f in schema} | {"edits": edits, "cost": cost, "turns": turns}
        return batches_of(rows(), schema)

    return pieces.drop("codes", "digests").join(decided, "piece").mapInArrow(finish, schema)


def repair_conversations(turns: DataFrame, key: str = "conv_id", number: str = "turn", role: str = "role",
                         text: str = "text", piece_turns: int = 20_000, piece_chars: int = 2 << 20) -> DataFrame:
    """Repaired conversations in pieces: ``key, piece, edits, cost, turns`` and counts of faults.

    The turns of a conversation are taken by ``number`` (an integer, nulls
    first), then role, the first characters of the text and a hash of it.  Null
    roles and texts count as one space.  Blank turns and repeats of an earlier
    role and text are deleted; a last character other than ``.``, ``!`` or
    ``?`` makes a turn truncated.  ``edits`` has a letter for each edit: D
    deleted, I inserted, K kept, R given another role; of equally cheap edits
    the ASCII-least are made.  Most conversations are one ``whole`` piece; the
    repaired turns of others follow each other in the order of ``piece``, each
    piece having at most about ``piece_turns`` turns or ``piece_chars`` characters.  Other columns of ``turns`` are not read.  No turns, no rows.
    """
    spark = turns.sparkSession
    fill = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    source = turns.select(F.col(key), F.col(number).cast("long").alias("number"), fill(role).alias("role"), fill(text).alias("text"))
    # The last field lets copies of one turn be dealt out to several tasks.
    order = [F.col(key), F.col("number"), F.col("role"), F.substring("text", 1, 20), F.xxhash64("text")]
    ordered = (source.repartitionByRange(*order, F.monotonically_increasing_id()).sortWithinPartitions(*order))
    path = scratch_path(spark, "conversation_pieces")
    into_pieces(ordered, key, piece_turns, piece_chars).write.parquet(path)
    pieces = spark.read.parquet(path)
    whole = pieces.where("whole").drop("codes", "digests")
    return whole.unionByName(joined_repairs(pieces.where("NOT whole"), key))


def conversation_reports(pieces: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per repaired conversation: its faults, the cost and letters of its edits, and a digest of the result.

    ``gaps`` are turn numbers missing between the least and the greatest,
    ``illegal`` neighbours whose roles can't follow each other, and
    ``repaired_sha256`` covers the lines ``role:text``.  A digest needs a
    conversation's text in one place and order, so the pieces of a long one
    stream through one task, which holds a few at a time.
    """
    missing = F.col("last_turn") - F.col("first_turn") + 1 - F.col("distinct_turns")
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit(":"), t.text))
    whole = pieces.where("whole").select(
        key, F.coalesce(missing, F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost",
        F.col("edits").alias("audit"), F.sha2(F.array_join(lines, "\n").cast("binary"), 256).alias("repaired_sha256"))
    schema = whole.schema

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
        for conversation, own in groupby(rows, lambda row: row[key]):
            total = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
            digest, edits, written, distinct, first, last, initial = sha256(), [], False, 0, None, None, None
            for row in own:
                for name in total:
                    total[name] += row[name]
                total["illegal"] += initial is not None and not sound_pair(initial, row["first_initial"])
                initial = row["last_initial"]
                if row["first_turn"] is not None:
                    first = row["first_turn"] if first is None else first
                    distinct += row["distinct_turns"] - (row["first_turn"] == last)
                    last = row["last_turn"]
                edits.append(row["edits"])
                for turn in row["turns"]:
                    digest.update(f"{chr(10) * written}{turn['role']}:{turn['text']}".encode())
                    written = True
            gaps = 0 if first is None else last - first + 1 - distinct
            yield pa.RecordBatch.from_pylist([total | {key: conversation, "gaps": gaps, "audit": "".join(edits),
                                                       "repaired_sha256": digest.hexdigest()}], to_arrow_schema(schema))

    several = pieces.where("NOT whole").repartition(key).sortWithinPartitions(key, "piece").mapInArrow(join, schema)
    return whole.unionByName(several)
