"""Search by words in any order, over track names, artists and albums.

Words are runs of Unicode letters, marks and numbers in NFC and lower case. A track
matches a term when it holds all its words, and matches are ranked by BM25: words count
more the fewer tracks hold them, and less in tracks with many words.

Terms with the same words have the same matches, so sets of words are searched. Tracks and sets
don't meet by single words, as a common word would bring together all that hold it. Instead each
track builds the searched sets from its own words, the rarest first, and drops a beginning that
no set has. A filter of fixed size tells which beginnings there are. So the work grows with
the tracks and the searched sets in each, not with tracks times terms.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.text import clean_term, nfc_lower
from cadenza.operators.lookup import first_order

# BM25's constants: how soon repeats of a word stop to count, and the weight of a track's length.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
FILTER_BITS = 27  # the filter of beginnings has 2**27 bits
STEP = 500  # tracks that build their sets at once
_FACTOR, _WHOLE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0x632BE59BD9B4E019)


def words(text: Column) -> Column:
    """The words of a text that is already folded, in order and with repeats."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def word_index(tracks: DataFrame) -> DataFrame:
    """track_id, size (its number of words) and counts (a map from word to its number) of
    each track with a word. A track has the values of its first row."""
    first = Window.partitionBy("track_id").orderBy(*first_order())
    rows = tracks.withColumn("_rank", F.row_number().over(first)).filter("_rank = 1")
    held = words(nfc_lower(F.concat_ws("\n", "track_name", "artists", "album_name")))
    counts = F.map_from_entries(F.transform(F.array_distinct("words"), lambda word: F.struct(
        word, F.size(F.filter("words", lambda other: other == word)))))
    return rows.select("track_id", held.alias("words")).select("track_id", F.size("words").alias("size"), counts.alias("counts"))


def _longer(start: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The codes of beginnings that have one more word."""
    mixed = (start ^ word) * _FACTOR
    return mixed ^ mixed >> np.uint64(32)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _beginnings(words: pd.Series) -> pd.Series:
    """The codes of a set's beginnings, and last of the whole set."""
    def codes(of: np.ndarray) -> np.ndarray:
        found = [np.zeros(1, np.uint64)]
        for word in [*of.view(np.uint64), _WHOLE]:
            found.append(_longer(found[-1], word))
        return np.concatenate(found[1:]).view(np.int64)
    return words.map(codes)


def _filter(codes: DataFrame) -> np.ndarray:
    """A bit for every place that one of the codes falls on."""
    place = F.shiftrightunsigned("code", 64 - FILTER_BITS).alias("place")
    words = (codes.select(place).groupBy(F.expr("place div 64").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits")).toPandas())
    bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bits[words["word"].to_numpy(np.int64)] = words["bits"]
    return bits.view(np.uint64)


def _known(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    place = codes >> np.uint64(64 - FILTER_BITS)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _held_sets(bits: np.ndarray, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """code, track_id and total (the sum of its words' gains) of the sets that each track holds, and
    of few others that the filter lets through."""
    for batch in batches:
        for at in range(0, len(batch), STEP):
            tracks = batch.iloc[at:at + STEP]
            words, gains = np.concatenate(tracks["words"].tolist()).view(np.uint64), np.concatenate(tracks["gains"].tolist())
            ends = tracks["words"].map(len).to_numpy().cumsum()
            track, following = np.arange(len(tracks)), np.concatenate(([0], ends[:-1]))
            code, total = np.zeros(len(tracks), np.uint64), np.zeros(len(tracks))
            while len(track):
                more = ends[track] - following  # words that can come next
                start = np.repeat(np.arange(len(track)), more)
                word = np.arange(len(start)) - np.repeat(more.cumsum() - more, more) + following[start]
                code = _longer(code[start], words[word])
                begun = _known(bits, code)
                start, word, code = start[begun], word[begun], code[begun]
                track, following, total = track[start], word + 1, total[start] + gains[word]
                whole = _longer(code, _WHOLE)
                asked = _known(bits, whole)
                yield pd.DataFrame({"code": whole[asked].view(np.int64), "track_id": tracks["track_id"].to_numpy()[track[asked]], "total": total[asked]})


def best_matches(requests: DataFrame, index: DataFrame, store: Callable[[DataFrame, str], DataFrame], n: int = 10) -> DataFrame:
    """clean_term, rank, track_id and score of the best ``n`` tracks for every distinct term.

    ``index`` comes from :func:`word_index` and should be a stored table. ``store`` writes a
    DataFrame under a name and returns it reread.
    """
    asked = requests.select(clean_term("term").alias("clean_term")).distinct()
    terms = store(asked.select("clean_term", F.array_distinct(words(nfc_lower("clean_term"))).alias("words"))
                  .filter(F.size("words") > 0), "terms")
    searched = terms.select(F.explode("words").alias("word")).distinct()
    held = (index.select(F.explode(F.map_keys("counts")).alias("word")).join(searched, "word", "left_semi")
            .groupBy("word").agg(F.count(F.lit(1)).alias("tracks")))
    number, mean_size = index.agg(F.count(F.lit(1)).cast("double")).scalar(), index.agg(F.avg("size")).scalar()
    weight = F.log1p((number - F.col("tracks") + 0.5) / (F.col("tracks") + 0.5))
    held = store(held.select("word", "tracks", weight.alias("weight")), "words")

    codes = F.transform("parts", lambda part: F.xxhash64(part["word"]))
    sets = (terms.select("clean_term", F.size("words").alias("length"), F.explode("words").alias("word")).join(held, "word")
            .groupBy("clean_term", "length").agg(F.array_sort(F.collect_list(F.struct("tracks", "word"))).alias("parts"))
            .filter(F.size("parts") == F.col("length")))  # else no track holds one of the words
    sets = store(sets.select("clean_term", _beginnings(codes).alias("codes")), "sets")
    bits = _filter(sets.select(F.explode("codes").alias("code")))

    fading = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("size") / mean_size)
    gain = F.col("weight") * (SATURATION + 1) * F.col("count") / (F.col("count") + fading)
    tracks = (index.select("track_id", "size", F.explode("counts").alias("word", "count")).join(held, "word")
              .select("track_id", "tracks", "word", gain.alias("gain"))
              .groupBy("track_id").agg(F.array_sort(F.collect_list(F.struct("tracks", "word", "gain"))).alias("parts"))
              .select("track_id", codes.alias("words"), F.col("parts.gain").alias("gains")))
    found = tracks.mapInPandas(partial(_held_sets, bits), "code long, track_id string, total double")
    best = Window.partitionBy("code").orderBy(F.desc("score"), "track_id")
    return (found.select("code", "track_id", F.round("total", 6).alias("score")).withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= n).join(sets.select("clean_term", F.element_at("codes", -1).alias("code")), "code")
            .select("clean_term", "rank", "track_id", "score"))
