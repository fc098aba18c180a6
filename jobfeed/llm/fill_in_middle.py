"""Fill-in-the-middle training texts: prefix, middle and suffix of a text in a new order, with markers.

A text is cut between units, which are runs of ASCII letters and single other
characters.  Two cuts and the order are drawn from a hash of the document's id,
so a rerun makes the same texts.

Cuts are found through Fenwick trees over fixed blocks of bytes.  One tree
counts the units and one the code points in front of a block; a descent by
powers of two leads to the block of a cut, and only that block is searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobfeed.llm.texts import slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
BLOCK_BYTES = 256


class Fenwick:
    """Sums over the blocks in front of a given one, and the block in which a sum is reached."""

    def __init__(self, counts: np.ndarray):
        self.tree = np.concatenate([[0], counts])
        step = 1
        while 2 * step < len(self.tree):
            upper = self.tree[2 * step::2 * step]
            upper += self.tree[step::2 * step][:len(upper)]
            step *= 2
        self.top = step

    def before(self, blocks: np.ndarray) -> np.ndarray:
        """The sum over all blocks in front of each of ``blocks``."""
        total, at = np.zeros(len(blocks), np.int64), blocks.copy()
        while at.any():
            total += self.tree[at]
            at &= at - 1
        return total

    def find(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block that holds the item of each rank, from 0, and the item's rank within it.

        For a rank beyond the last item, the last block.
        """
        at, rest, step = np.zeros(len(ranks), np.int64), ranks.copy(), self.top
        while step:
            further = np.minimum(at + step, len(self.tree) - 1)
            fits = (further == at + step) & (self.tree[further] <= rest)
            rest -= np.where(fits, self.tree[further], 0)
            at = np.where(fits, further, at)
            step //= 2
        return np.minimum(at, len(self.tree) - 2), rest


class Cuts:
    """Positions of units and code points in texts that are laid end to end."""

    def __init__(self, texts: list[bytes]):
        self.ends = np.cumsum([0, *map(len, texts)])
        size = -(-int(self.ends[-1]) // BLOCK_BYTES) + 1
        data = np.zeros(size * BLOCK_BYTES, np.uint8)
        data[:self.ends[-1]] = np.frombuffer(b"".join(texts), np.uint8)
        letter = ((data | 32) - ord("a")).astype(np.uint8) < 26
        self.points = (data & 0xC0) != 0x80  # not inside a code point
        self.points[self.ends[-1]:] = False
        again = letter.copy()  # a letter after a letter of the same text
        again[1:] &= letter[:-1]
        again[self.ends[:-1]] = False
        self.units = self.points & ~again
        self.unit_tree, self.point_tree = (Fenwick(m.reshape(-1, BLOCK_BYTES).sum(1)) for m in (self.units, self.points))

    def count(self, tree: Fenwick, marks: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The marks in front of each byte position."""
        blocks, rest = np.divmod(at, BLOCK_BYTES)
        inside = np.arange(BLOCK_BYTES) < rest[:, None]
        return tree.before(blocks) + (marks.reshape(-1, BLOCK_BYTES)[blocks] & inside).sum(1)

    def at_unit(self, ranks: np.ndarray) -> np.ndarray:
        """The byte position of each unit by its rank among those of all texts."""
        blocks, rest = self.unit_tree.find(ranks)
        reached = np.cumsum(self.units.reshape(-1, BLOCK_BYTES)[blocks], axis=1, dtype=np.int16) > rest[:, None]
        return blocks * BLOCK_BYTES + reached.argmax(1)


def rearranged(texts: list[bytes], draws: np.ndarray, plain_percent: int, spm_percent: int) -> dict[str, list]:
    """Columns made of each text and its four random numbers."""
    cuts = Cuts(texts)
    starts, ends = cuts.ends[:-1], cuts.ends[1:]
    before = cuts.count(cuts.unit_tree, cuts.units, cuts.ends)
    n = np.diff(before)
    chosen = np.sort(draws[:, :2] % (n[:, None] + 1), axis=1)
    # A cut after the last unit is the text's end, which the next text's first unit may share.
    at = np.stack([np.where(c == n, ends, cuts.at_unit(np.minimum(before[:-1] + c, max(before[-1] - 1, 0))))
                   for c in chosen.T], axis=1)
    points = [cuts.count(cuts.point_tree, cuts.points, p) for p in (starts, at[:, 0], at[:, 1])]
    out: dict[str, list] = {k: [] for k in ("n_units", "form", "prefix_chars", "middle_chars", "text")}
    out["n_units"] = n.tolist()
    for text, start, (a, b), p, m, third, fourth in zip(
            texts, starts.tolist(), at.tolist(), (points[1] - points[0]).tolist(), (points[2] - points[1]).tolist(),
            (draws[:, 2] % 100).tolist(), (draws[:, 3] % 100).tolist()):
        if not text or third >= 100 - plain_percent or PREFIX in text or SUFFIX in text or MIDDLE in text:
            form, p, m = "plain", None, None
        else:
            prefix, middle, suffix = text[:a - start], text[a - start:b - start], text[b - start:]
            if fourth < spm_percent:
                form, text = "spm", b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
            else:
                form, text = "psm", b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
        for name, value in (("form", form), ("prefix_chars", p), ("middle_chars", m), ("text", text)):
            out[name].append(value)
    return out


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: str = "1",
                   plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """``docs`` with each text rearranged, and ``n_units, form, prefix_chars, middle_chars``.

    ``form`` is ``plain`` (left as it is), ``psm`` (prefix, suffix, middle) or
    ``spm`` (suffix, prefix, middle, for ``spm_percent`` of the others).  Empty
    and null texts and those that contain a marker stay plain; a null text
    becomes empty.  Counts are in code points, null for plain texts.  Rows with
    the same id, or none, draw the same numbers.  Columns of ``docs`` named
    like a new one are replaced.  No row leaves its partition.
    """
    new = T.StructType.fromDDL("n_units long, form string, prefix_chars long, middle_chars long")
    kept = [f for f in docs.schema if f.name.lower() not in {n.name for n in new}]
    schema = T.StructType([*kept, *new])
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    draws = F.array(*(F.conv(F.substring(digest, i, 8), 16, 10).cast("long") for i in (1, 9, 17, 25)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, text):
                numbers = part.column(len(kept)).flatten().to_numpy().reshape(-1, 4)
                made = rearranged([t or b"" for t in texts], numbers, plain_percent, spm_percent)
                columns = {name: part.column(i) for i, name in enumerate(part.schema.names[:-1])}
                columns |= {f.name: pa.array(made[f.name], pa.string() if f.name == "form" else pa.int64()) for f in new}
                columns[text] = pa.array(made["text"], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([columns[f.name] for f in schema], names=schema.names)

    return docs.select(*(f.name for f in kept), draws.alias("__draws")).mapInArrow(run, schema)


def restored(text: Column, form: Column) -> Column:
    """The text that was rearranged into ``text``."""
    parts = F.split(text, "<[PSM]>")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(text))
