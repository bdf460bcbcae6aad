"""Read the export files listed in a DataFrame, splitting large ones at record boundaries.

A newline terminates a record only outside quotes, and a task cannot determine the quote state from
its own block. The first pass therefore scans blocks in parallel for both initial states (outside
and inside quotes), recording the first record boundary and the quote state transition. Composing
the transitions of the preceding blocks selects the correct boundary, and the second pass reads the
resulting splits. Only one small row per block is shuffled. (Ge et al., "Speculative Distributed CSV
Data Parsing for Big Data Analytics", SIGMOD 2019, describe this as the two-pass approach.)

Quoting follows the parser: a quote opens only at the start of a field, and only if it is closed
later. An even-length run of quotes therefore has no effect. An odd-length run *flips* the state if
it starts a field, and otherwise *resets* it to outside, since it is a closing quote or a literal.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead

from margenta.sources.files import estimate_task_count, flat_map_rows, open_file

SPLIT_BYTES = 4 * 2**20

# Multi-terabyte files use larger blocks, which bounds the size of each file's window partition.
_BLOCKS_PER_FILE = 2**20

_FIRST_RECORD_TEMPLATE = rb'(?:\r?\n)*+(?:[^"\n]++|(?<![^|\n])"(?:[^"]++|"")*+%b|")++\n'
_HEADER_PATTERN = re.compile(_FIRST_RECORD_TEMPLATE % b'"')
# Used on a file prefix, where an open quote may be closed beyond the bytes read so far.
_PARTIAL_HEADER_PATTERN = re.compile(_FIRST_RECORD_TEMPLATE % rb'(?:"|\Z)')

_BLOCK_SCAN_SCHEMA = (
    "file_id bigint, path string, length bigint, start bigint, outside_cut bigint,"
    " inside_cut bigint, resets boolean, flips bigint, quotes_end bigint"
)


def _read_block(file: pa.NativeFile, start: int, size: int) -> np.ndarray:
    """Read a block and its preceding byte, extended to finish any quote run that starts in it."""
    data = file.read_at(size + 1, start - 1) if start else b"\n" + file.read_at(size, 0)
    while data.endswith(b'"') and data.strip(b'"') and start + len(data) <= file.size():
        lookahead = file.read_at(len(data), start + len(data) - 1)
        data += lookahead[: len(lookahead) - len(lookahead.lstrip(b'"')) + 1]
    return np.frombuffer(data, np.uint8)


def _scan_block(block: dict) -> list[dict]:
    with open_file(block["path"]) as file:
        data = _read_block(file, block["start"], block["size"])
    edges = np.flatnonzero(np.diff(data == ord('"'), prepend=False, append=False))
    run_starts, run_ends = edges[0::2], edges[1::2]
    # A quote run that starts before this block belongs to an earlier block.
    is_odd_run = ((run_ends - run_starts) % 2 == 1) & (run_starts > 0)
    run_starts = run_starts[is_odd_run]
    run_ends = run_ends[is_odd_run]
    is_reset = ~np.isin(data[run_starts - 1], list(b"|\n"))
    # For each prefix of the runs: the run count at the last reset, and the number of flips since.
    run_counts = np.arange(len(run_starts) + 1)
    last_reset = np.maximum.accumulate(run_counts * np.append(False, is_reset))
    flips = run_counts - last_reset

    summary = {"resets": bool(last_reset[-1]), "flips": int(flips[-1])}
    if len(run_starts):
        summary["quotes_end"] = block["start"] + int(run_ends[-1]) - 1
    newlines = np.flatnonzero(data[1 : block["size"] + 1] == ord("\n")) + 1
    runs_before = np.searchsorted(run_starts, newlines)
    for name, in_quotes in (("outside_cut", 0), ("inside_cut", 1)):
        boundaries = newlines[
            (flips[runs_before] + in_quotes * (last_reset[runs_before] == 0)) % 2 == 0
        ]
        summary[name] = block["start"] + int(boundaries[0]) if len(boundaries) else None
    return [summary]


def _compute_splits(files_df: DataFrame, split_bytes: int, num_tasks: int) -> DataFrame:
    """Return record-aligned byte ranges, from ``cut`` to ``stop``, that together cover each file.

    ``quotes_end`` is the end offset of the file's last odd-length quote run. A quote that is still
    open at that offset is treated as a literal.
    """
    block_size = f"greatest({split_bytes}L, length DIV {_BLOCKS_PER_FILE} + 1)"
    blocks_df = files_df.selectExpr(
        "file_id",
        "path",
        "length",
        f"explode(sequence(0L, length - 1, {block_size})) AS start",
    ).withColumn("size", expr(f"least({block_size}, length - start)"))
    file_window = Window.partitionBy("file_id", "path")
    ordered_window = file_window.orderBy("start")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    boundary_expr = """
        CASE WHEN start = 0 THEN 0
             WHEN (flipped - coalesce(flipped_at_reset, 0)) % 2 = 1 AND start < quotes_end
             THEN inside_cut ELSE outside_cut END"""
    return (
        flat_map_rows(blocks_df.repartition(num_tasks), _scan_block, _BLOCK_SCAN_SCHEMA)
        .withColumn("flipped", F.sum("flips").over(ordered_window) - col("flips"))
        .withColumn(
            "flipped_at_reset",
            F.max(expr("IF(resets, flipped, NULL)")).over(preceding_window),
        )
        .withColumn("quotes_end", F.max("quotes_end").over(file_window))
        .withColumn("cut", expr(boundary_expr))
        .filter("cut IS NOT NULL")
        .withColumn("stop", coalesce(lead("cut").over(ordered_window), "length"))
        .select("file_id", "path", "cut", "stop", "quotes_end")
    )


def _read_header(file: pa.NativeFile, quotes_end: int) -> bytes:
    """Return the bytes from the start of the file through the end of its first record."""
    size = 2**12
    while size < file.size():
        # A truncated quote run could be mistaken for a closing quote.
        prefix = file.read_at(size, 0).rstrip(b'"')
        if match := (
            _HEADER_PATTERN if len(prefix) >= quotes_end else _PARTIAL_HEADER_PATTERN
        ).match(prefix):
            return match.group()
        size *= 4
    content = file.read_at(file.size(), 0)
    return match.group() if (match := _HEADER_PATTERN.match(content)) else content


def _read_split(piece: dict) -> list[dict]:
    with open_file(piece["path"]) as file:
        header = _read_header(file, piece["quotes_end"] or 0) if piece["cut"] else b""
        start = max(piece["cut"], len(header))
        return [
            {"content": header + file.read_at(max(0, piece["stop"] - start), start)}
        ]


def read_file_splits(files_df: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read ``file_id, path, length`` rows into ``file_id, path, content`` splits with headers.

    The resulting records do not depend on ``split_bytes``. No folder listing is needed, so the
    number of files is not limited by a single machine's memory.
    """
    num_tasks, max_file_bytes = estimate_task_count(files_df)
    is_large = col("length") > split_bytes
    splits_df = files_df.filter(~is_large).selectExpr(
        "file_id", "path", "0L AS cut", "length AS stop", "length AS quotes_end"
    )
    if max_file_bytes > split_bytes:
        splits_df = splits_df.unionByName(
            _compute_splits(files_df.filter(is_large), split_bytes, num_tasks)
        )
    schema = "file_id bigint, path string, content binary"
    return flat_map_rows(splits_df.repartition(num_tasks), _read_split, schema, batch=1)
