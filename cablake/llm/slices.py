"""Work on the texts of an Arrow batch in slices, so that long texts do not multiply a task's memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_CHARS = 3_000_000


def in_slices(function: Callable[[pd.Series], pd.Series | pd.DataFrame], texts: pd.Series) -> pd.Series | pd.DataFrame:
    """``function`` of consecutive slices of ``texts``, put together in order.

    A slice holds about ``SLICE_CHARS`` characters, or one longer text. ``texts`` must not be empty.
    """
    of = (texts.str.len().fillna(0).cumsum() // SLICE_CHARS).to_numpy()
    return pd.concat([function(part) for _, part in texts.groupby(of, sort=False)], ignore_index=True)


def text_slices(batch: pa.RecordBatch, text: str, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """``batch`` in consecutive slices, each with about ``most`` bytes of text in column ``text``, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // most)) + 1
    edges = [0, *cuts.tolist(), batch.num_rows]
    for begin, end in zip(edges, edges[1:]):
        if end > begin:
            yield batch.slice(begin, end - begin)
