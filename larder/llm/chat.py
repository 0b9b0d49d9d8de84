"""Roles of a raw transcript's lines, recovered by a hidden Markov model, and its turns.

A line's state is its speaker's role and whether it opens a turn.  What can be seen of it is
its speaker marker (``User:``, ``[assistant]``, ``Q:`` ...), whether a blank line comes
before it, whether it asks, and whether it is long.  Labelled transcripts give the counts of
states, of what is seen in each, and of moves between them; Viterbi's algorithm then finds
the likeliest states of each transcript as a whole.

A transcript may be of any length: it is worked on in segments of line numbers.  A segment is
first reduced to the best score between every pair of border states, those small tables are
chained per transcript, and each segment is then traced between its two settled borders.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
STATES = 2 * len(ROLES)  # role, then role opening a turn
SEGMENT = 1 << 26  # line numbers
LONG_LINE = 80

#: Names by which transcripts mark who speaks.
NAMES = {
    "system": "system sys instruction instructions",
    "user": "user human me q question customer client student",
    "assistant": "assistant ai bot a answer agent model helper",
}
_ROLE_OF = {name: i + 1 for i, role in enumerate(ROLES) for name in NAMES[role].split()}
MARKER = re.compile(r"^\s*[\[<(*#]*\s*([^\W\d_]{1,16})\s*[\])>*]*\s*[:>\]]+\**\s*")
SEEN = (len(ROLES) + 2) * 8


def _marker(line: str) -> tuple[int, int]:
    """0 for none, 1 to 3 for a role's name, 4 for another name; and where the words begin."""
    found = MARKER.match(line)
    if not found:
        return 0, 0
    role = _ROLE_OF.get(found[1].lower(), len(ROLES) + 1)
    return role, found.end() if role <= len(ROLES) else 0


def _see(lines: list[str]) -> np.ndarray:
    out, blank = [], True
    for line in lines:
        shown = line.rstrip()
        out.append(_marker(line)[0] * 8 + blank * 4 + shown.endswith("?") * 2 + (len(shown) > LONG_LINE))
        blank = not shown
    return np.array(out, np.int64)


def _lines(table: pa.Table) -> pa.Table:
    return table.sort_by([("line_no", "ascending"), ("text", "ascending")])


def _segmented(lines: DataFrame, *more: str) -> DataFrame:
    number = F.coalesce(F.col("line_no").cast("long"), F.lit(0))
    return lines.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.floor(number / SEGMENT).alias("segment"),
        number.alias("line_no"),
        F.coalesce("text", F.lit("")).alias("text"),
        *more,
    )


def learn(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log chances of what is seen in each state and of moves between states.

    ``labelled`` has conv_id, line_no, text, role and opens (whether the line opens a turn).
    Lines whose role is null or unknown are left out.  Counts cover all of it.
    """

    def count(table: pa.Table) -> pa.Table:
        table = _lines(table)
        states = np.array([ROLES.index(r) for r in table["role"].to_pylist()])
        states += len(ROLES) * np.array(table["opens"].to_pylist(), np.int64)
        seen = _see(table["text"].to_pylist())
        cells = np.concatenate([states * SEEN + seen, STATES * SEEN + states[:-1] * STATES + states[1:]])
        cell, n = np.unique(cells, return_counts=True)
        return pa.table({"cell": cell, "n": n})

    rows = _segmented(labelled, "role", F.coalesce("opens", F.lit(False)).alias("opens")).filter(F.col("role").isin(*ROLES))
    counted = rows.groupBy("conv_id", "segment").applyInArrow(count, "cell long, n long")
    cells = np.zeros(STATES * (SEEN + STATES))
    for r in counted.groupBy("cell").agg(F.sum("n").alias("n")).collect():  # a cell each at most
        cells[r.cell] = r.n
    seen, moves = np.split(cells, [STATES * SEEN])
    seen, moves = seen.reshape(STATES, SEEN) + 0.1, moves.reshape(STATES, STATES) + 0.01
    # An open turn can only go on in its own role.
    inner = np.arange(STATES)[None, :] < len(ROLES)
    other = np.arange(STATES)[:, None] % len(ROLES) != np.arange(STATES)[None, :] % len(ROLES)
    chance = np.log(moves / moves.sum(1, keepdims=True))
    return np.log(seen / seen.sum(1, keepdims=True)), np.where(inner & other, -1e9, chance)


def _trace(seen: np.ndarray, moves: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best scores of every last state, and the states before them, from scores of the first."""
    score, back = begin + seen[0], np.zeros((len(seen), STATES), np.int64)
    for t in range(1, len(seen)):
        paths = score[:, None] + moves
        back[t] = paths.argmax(0)
        score = paths.max(0) + seen[t]
    return score, back


def recover_turns(lines: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """conv_id, line_no (of the first line), role, continues, text and rendered, one row per turn.

    ``lines`` has conv_id, line_no (ascending within a transcript) and text; nulls count as
    number 0 and as an empty line, and repeated rows as repeated lines.  A turn that crosses
    a segment's border comes in several rows, all but the first with ``continues``.  The
    ``rendered`` texts of a transcript, one after another, are its canonical form.
    """
    emit, moves = model
    start = np.where(np.arange(STATES) < len(ROLES), -1e9, 0.0)  # a transcript begins with a turn
    lines = _segmented(lines)

    def reduce(table: pa.Table) -> pa.Table:
        seen = emit[:, _see(_lines(table)["text"].to_pylist())].T
        best = [_trace(seen, moves, np.where(np.arange(STATES) == s, 0.0, -1e9))[0] for s in range(STATES)]
        return pa.table(
            {"conv_id": table["conv_id"][:1], "segment": table["segment"][:1], "best": [np.concatenate(best).tolist()]}
        )

    def chain(table: pa.Table) -> pa.Table:
        table = table.sort_by("segment")
        scores, backs = start, []
        for k, best in enumerate(table["best"].to_pylist()):
            between = np.array(best).reshape(STATES, STATES)
            enter = scores[:, None] + (moves if k else np.where(np.eye(STATES) > 0, 0.0, -2e9))
            through = enter.max(0)[:, None] + between
            backs.append((enter.argmax(0), through.argmax(0)))
            scores = through.max(0)
        state, borders = int(scores.argmax()), []
        for before, entered in reversed(backs):
            first = int(entered[state])
            borders.append((first, state))
            state = int(before[first])
        borders.reverse()
        goes_on = [b[0] < len(ROLES) for b in borders[1:]] + [False]
        return pa.table(
            {
                "conv_id": table["conv_id"],
                "segment": table["segment"],
                "first": pa.array([b[0] for b in borders], pa.int64()),
                "last": pa.array([b[1] for b in borders], pa.int64()),
                "goes_on": pa.array(goes_on, pa.bool_()),
            }
        )

    def render(table: pa.Table, border: pa.Table) -> pa.Table:
        table, border = _lines(table), border.to_pylist()[0]
        texts, numbers = table["text"].to_pylist(), table["line_no"].to_pylist()
        begin = np.where(np.arange(STATES) == border["first"], 0.0, -1e9)
        _, back = _trace(emit[:, _see(texts)].T, moves, begin)
        states = [border["last"]]
        for t in range(len(texts) - 1, 0, -1):
            states.append(int(back[t, states[-1]]))
        states.reverse()
        opens = [t for t, s in enumerate(states) if t == 0 or s >= len(ROLES)] + [len(texts)]
        rows = []
        for a, b in zip(opens, opens[1:]):
            role, continues = ROLES[states[a] % len(ROLES)], states[a] < len(ROLES)
            own = texts[a:b]
            own[0] = own[0][_marker(own[0])[1] :]
            text = "\n".join(own).strip("\n")
            tail = "\n" if b == len(texts) and border["goes_on"] else "<|end|>\n"
            rendered = ("" if continues else f"<|{role}|>\n") + text + tail
            rows.append((table["conv_id"][0].as_py(), numbers[a], role, continues, text, rendered))
        return pa.Table.from_pylist([dict(zip(TURN.names, r)) for r in rows], schema=TURN)

    keys = ["conv_id", "segment"]
    tables = lines.groupBy(*keys).applyInArrow(reduce, "conv_id long, segment long, best array<double>")
    borders = tables.groupBy("conv_id").applyInArrow(
        chain, "conv_id long, segment long, first long, last long, goes_on boolean"
    )
    schema = "conv_id long, line_no long, role string, continues boolean, text string, rendered string"
    return lines.groupBy(*keys).cogroup(borders.groupBy(*keys)).applyInArrow(render, schema)


TURN = pa.schema(
    [("conv_id", pa.int64()), ("line_no", pa.int64()), ("role", pa.string()), ("continues", pa.bool_())]
    + [("text", pa.string()), ("rendered", pa.string())]
)
