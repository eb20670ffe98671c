"""Best-two-fit packing of documents into training sequences of fixed capacity.

A sequence is opened with the longest item left and filled greedily with the
longest that fits. Then its smallest item is taken out again, if two of the items
left fill the wider gap more tightly. All items of a length are alike to the
packer, so it works on counts by length and each step is a few bit operations.

Items are dealt to groups by a hash, and each group is packed by one task. The
number of groups follows the number of items, so a task holds a bounded number of
short rows at any size of the corpus, and at most the last sequence of a group is
left part empty.

Results in odd cases: items of length 0 or null, or longer than the capacity, are
an error of the caller and fail the job. Equal items and repeated ids are packed
as they come. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

GROUP_ITEMS = 100_000  # expected items in a group


class Stock:
    """How many items of each length are left."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.counts = np.bincount(lengths, minlength=capacity + 1).tolist()
        self.present = sum(1 << n for n, count in enumerate(self.counts) if count)

    def longest(self, room: int) -> int:
        """The longest length left that fits, or 0."""
        return max(0, (self.present & ((2 << room) - 1)).bit_length() - 1)

    def take(self, length: int) -> None:
        self.counts[length] -= 1
        if not self.counts[length]:
            self.present ^= 1 << length

    def put_back(self, length: int) -> None:
        self.counts[length] += 1
        self.present |= 1 << length

    def best_pair(self, room: int, above: int) -> tuple[int, int] | None:
        """Two items that together fill ``room`` best, if with more than ``above``."""
        best, a = None, self.longest(room - 1)
        while 2 * a > above and a:
            b = self.longest(min(a - (self.counts[a] < 2), room - a))
            if b and a + b > above:
                best, above = (a, b), a + b
                if above == room:
                    break
            a = self.longest(a - 1)
        return best


def pack(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """The lengths in each sequence, the longest items first."""
    stock, sequences = Stock(lengths, capacity), []
    while stock.present:
        inside, room = [], capacity
        while length := stock.longest(room):
            stock.take(length)
            inside.append(length)
            room -= length
        if room and len(inside) > 1 and stock.present:
            smallest = inside[-1]
            if pair := stock.best_pair(room + smallest, smallest):
                stock.put_back(inside.pop())
                for length in pair:
                    stock.take(length)
                    inside.append(length)
        sequences.append(inside)
    return sequences


def _packed(capacity: int, columns: list[str], group: pd.DataFrame) -> pd.DataFrame:
    lengths = group["length"].to_numpy()
    if len(lengths) and (lengths.min() < 1 or lengths.max() > capacity):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    sequences = pack(lengths, capacity)
    order = np.argsort(lengths, kind="stable")
    next_of = np.searchsorted(lengths[order], np.arange(capacity + 1)).tolist()
    rows, numbers, offsets = [], [], []
    first = int(group["group"].iloc[0]) << 32
    for number, inside in enumerate(sequences):
        offset = 0
        for length in inside:
            rows.append(next_of[length])
            next_of[length] += 1
            numbers.append(first + number)
            offsets.append(offset)
            offset += length
    packed = group.iloc[order[rows]][columns].reset_index(drop=True)
    return packed.assign(sequence_id=numbers, offset=offsets)


def pack_items(items: DataFrame, capacity: int, key: str = "doc_id") -> DataFrame:
    """``items`` (a stored table with a long column ``length``) with sequence_id and
    offset, the item's place in its sequence."""
    groups = items.count() // GROUP_ITEMS + 1
    schema = T.StructType(list(items.schema.fields) + [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    dealt = items.withColumn("group", F.pmod(F.xxhash64(*items.columns), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(partial(_packed, capacity, items.columns), schema)
