"""Rearrange documents so that a model learns to fill in a missing middle.

Each text is cut at two places into prefix, middle and suffix, and these are
written in another order, each behind a marker. Where to cut and which order to
use follow from a hash of the document's id, so reruns agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.common import blocks

MARKERS = ("<P>", "<S>", "<M>")
# Text cut at once in a worker; the arrays over its characters take some thirty times as much.
BLOCK_BYTES = 2_000_000


def characters(texts: pa.Array) -> pa.ListArray:
    """Each text as the list of its characters (code points), which share the text's bytes."""
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    content = np.frombuffer(data, np.uint8)[: ends[-1]] if data else np.zeros(0, np.uint8)
    # A byte that doesn't continue a character starts one.
    starts = np.flatnonzero((content[ends[0] :] & 0xC0) != 0x80).astype(np.int32) + ends[0]
    units = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, ends[-1]).astype(np.int32)), data or pa.py_buffer(b""))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, ends).astype(np.int32)), units)


def cut(texts: pa.Array, first: pa.Array, second: pa.Array) -> list[pa.Array]:
    """Prefix, middle and suffix of each text, cut after `first` and `second` characters."""
    lists = characters(texts)
    units, parents = pc.list_flatten(lists), pc.list_parent_indices(lists)
    ordinals = pc.subtract(pa.array(np.arange(len(units))), pc.take(lists.offsets, parents))
    is_prefix, before_suffix = pc.less(ordinals, pc.take(first, parents)), pc.less(ordinals, pc.take(second, parents))
    lengths = pc.list_value_length(lists)
    pieces = []
    for role, length in ((is_prefix, first), (pc.and_not(before_suffix, is_prefix), pc.subtract(second, first)),
                         (pc.invert(before_suffix), pc.subtract(lengths, second))):
        offsets = np.append(0, np.cumsum(length.to_numpy(zero_copy_only=False))).astype(np.int32)
        pieces.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), pc.filter(units, role)), ""))
    return pieces


def _arranged(markers: Sequence[str]):
    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p, s, m = markers
        for batch in blocks(batches, BLOCK_BYTES):
            text, form = batch.column("text"), batch.column("form")
            prefix, middle, suffix = cut(text, batch.column("_first"), batch.column("_second"))
            psm = pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, "")
            spm = pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, "")
            output = pc.case_when(pc.make_struct(pc.equal(form, "psm"), pc.equal(form, "spm")), psm, spm, text)
            yield batch.drop_columns(["text", "_first", "_second"]).append_column("output", output)
    return arrange


def _draw(number: int, seed: int) -> Column:
    """The id's `number`-th random draw, from 0 to 2**32 - 1."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, percent: int = 90, suffix_first: int = 20, seed: int = 1,
                   markers: Sequence[str] = MARKERS) -> DataFrame:
    """Documents (doc_id, text) in fill-in-the-middle form.

    Returns for each row: doc_id, n (characters of the text), form, prefix_chars,
    middle_chars and output. `form` is "psm" (prefix, suffix, middle), "spm" (suffix
    first, in `suffix_first` percent of the rearranged texts) or "plain". Plain texts
    stay as they are: all but `percent` percent, and those that are empty or
    hold a marker. A null text counts as empty. Rows that repeat an id are cut by the
    same draws. Other columns of `docs` are left out.
    """
    text, n = F.col("text"), F.col("n")
    marked = F.lit(False)
    for marker in markers:
        marked = marked | text.contains(marker)
    plain = (n == 0) | marked | (_draw(3, seed) % 100 >= percent)
    form = F.when(plain, "plain").when(_draw(4, seed) % 100 < suffix_first, "spm").otherwise("psm")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("n", F.char_length("text").cast("long"))
    ends = [_draw(i, seed) % (n + 1) for i in (1, 2)]
    rows = rows.select("doc_id", "text", "n", form.alias("form"), F.least(*ends).alias("_first"), F.greatest(*ends).alias("_second"))
    shown = lambda c: F.when(F.col("form") != "plain", c)
    rows = rows.withColumns({"prefix_chars": shown(F.col("_first")), "middle_chars": shown(F.col("_second") - F.col("_first"))})
    kept = [f for f in rows.schema.fields if f.name not in ("text", "_first", "_second")]
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    arranged = rows.mapInArrow(_arranged(markers), f"{columns}, output string")
    return arranged.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output")


def restored(output: Column, form: Column, markers: Sequence[str] = MARKERS) -> Column:
    """The original text of an output of `fill_in_middle`."""
    parts = F.split(output, "|".join(re.escape(m) for m in markers), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
