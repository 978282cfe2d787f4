"""Count a vocabulary's tokens in every document without building the token ids.

Byte-level BPE never merges across the start of white space, so a text is a
sequence of pre-tokens: white space and the characters up to the next one.
Each distinct pre-token is encoded once, its count is joined to the
pre-token frequencies of the documents, and the products are summed.  The
join runs inside the tasks, on hashed pre-tokens: most distinct ones are rare,
so a join by shuffle would move several times the size of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelstats.llm.bpe import encoder
from reelstats.llm.wordarrays import SPACE, slices, span_hashes, text_bytes

#: Pre-tokens whose counts a task remembers from slice to slice.
REMEMBERED = 1_000_000
#: UTF-8 forms of the white space outside ASCII.
_WIDE_SPACES = {char.encode() for char in "\x85\xa0     　"} | {
    chr(code).encode() for code in range(0x2000, 0x200B)
}


def count_tokens(
    docs: DataFrame, vocabulary: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its UTF-8 bytes, its tokens, and whether they exceed ``limit``.

    Counts equal those of the ``tokenizers`` library for the vocabulary, special
    strings inside texts included.  A null text counts as empty.  Repeated rows
    and null ids keep their rows; other columns are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, known = encoder(vocabulary), {}
        for batch in batches:
            for part in slices(batch, text_col):
                data, offsets = text_bytes(part.column(text_col))
                starts = pretoken_starts(data, offsets)
                ends = np.append(starts[1:], len(data))
                keys, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
                tokens = np.empty(len(keys), np.int64)
                for place, (key, start, end) in enumerate(zip(keys.tolist(), starts[first].tolist(), ends[first].tolist())):
                    if (found := known.get(key)) is None:
                        text = data[start:end].tobytes().decode()
                        found = known[key] = encode.count(text)
                    tokens[place] = found
                if len(known) > REMEMBERED:
                    known.clear()
                rows = np.searchsorted(offsets, starts, side="right") - 1
                sums = np.bincount(rows, tokens[which], minlength=part.num_rows).astype(np.int64)
                yield pa.RecordBatch.from_pydict(
                    {id_col: part.column(id_col), "n_bytes": np.diff(offsets), "n_tokens": sums, "over_limit": sums > limit}
                )

    schema = f"{id_col} {id_type}, n_bytes long, n_tokens long, over_limit boolean"
    return docs.select(id_col, text_col).mapInArrow(count, schema)


def pretoken_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where white space follows another character, and where each text starts."""
    space = SPACE[data]
    starts = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    wide = starts[data[starts - 1] >= 0x80]
    inside = [at for at in wide.tolist() if data[max(0, at - 3) : at].tobytes().endswith(tuple(_WIDE_SPACES))]
    starts = np.union1d(np.setdiff1d(starts, inside, assume_unique=True), offsets[:-1])
    return starts[starts < len(data)]
