"""Suggestions for searches that found nothing: the most similar track name.

Term and name are compared in NFC and lower case. One edit inserts, deletes or replaces a
code point, and a term may differ by one edit for every four of its code points, but by
two at most.

The join never compares all names with all terms. A name is cut into two segments more
than there are edits allowed, so at least two segments stand unchanged in any term
that is similar enough, near their own places. Terms list the substrings at these places and
meet the names by two segments at once, so names that have only a word in common with a term
don't meet it. Only such pairs are compared in full.
"""

from __future__ import annotations

from itertools import accumulate, chain, combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.text import nfc_lower
from cadenza.operators.lookup import term_counts

SIGNS_PER_EDIT = 4
MOST_EDITS = 2
UNCHANGED = 2  # segments by which a term meets a name


def _places(edits: int) -> list[list[int]]:
    """Where unchanged segments of a name can be in a term: by how many signs the term is longer, then
    the number of each segment and how far it has moved.

    Edits count for the segment they are in or before. Going from the start, take a segment as soon as
    there were fewer edits since the last one taken than segments, itself included. It is unchanged, and
    each one passed over stands for one edit. So it has moved by as many places as were passed over, at
    most, and as many edits are left for the end as segments.
    """
    found = []
    for taken in combinations(range(edits + UNCHANGED), UNCHANGED):
        passed = [b - a - 1 for a, b in zip((-1, *taken), (*taken, edits + UNCHANGED))]
        for moves in product(*(range(-n, n + 1) for n in passed)):
            *moved, longer = accumulate(moves)
            found.append([longer, *chain(*zip(taken, moved))])
    return found


def _meeting(texts: DataFrame, text: str, moved: bool) -> DataFrame:
    """A row with a ``key`` for each choice of segments of a ``text`` that is searched for with ``allowed``
    edits: of a name where they are, of a term also where they may have ``moved`` to."""
    places = F.lit(None)
    for edits in range(1, MOST_EDITS + 1):
        some = [p for p in _places(edits) if moved or not any((p[0], *p[2::2]))]
        places = F.when(F.col("allowed") == edits, F.lit(some)).otherwise(places)
    longer, *place = (F.col("place")[i] for i in range(1 + 2 * UNCHANGED))
    length, count = F.char_length(text) - longer, F.col("allowed") + UNCHANGED
    parts, inside = [], F.lit(True)
    for number, move in zip(place[::2], place[1::2]):
        start, end = (F.floor(n * length / count).cast("int") for n in (number, number + 1))
        size = end - start
        inside &= (start + move >= 0) & (start + move + size <= F.char_length(text))
        parts += [number, F.substring(text, start + move + 1, size)]
    return (texts.select("*", F.explode(places).alias("place")).filter(inside)
            .withColumn("key", F.xxhash64("allowed", length, *parts)).drop("place"))


def _searched(names: DataFrame) -> DataFrame:
    """Each name for every number of edits that a term of similar length has."""
    length = F.char_length("folded")
    shortest = (SIGNS_PER_EDIT - 1) * F.col("allowed")
    longest = SIGNS_PER_EDIT * (F.col("allowed") + 1) - 1 + F.col("allowed")
    return (names.withColumn("allowed", F.explode(F.sequence(F.lit(1), F.lit(MOST_EDITS))))
            .filter((length >= shortest) & ((F.col("allowed") == MOST_EDITS) | (length <= longest))))


def suggestions(requests: DataFrame, tracks: DataFrame) -> DataFrame:
    """clean_term, requests, suggested_name and edits of every term that named no track
    but is similar to a name. The name with the fewest edits is suggested, ties to the first."""
    named = tracks.select(F.col("track_name").alias("clean_term")).filter("clean_term is not null").distinct()
    names = (named.select(F.col("clean_term").alias("name"), nfc_lower("clean_term").alias("folded"))
             .groupBy("folded").agg(F.min("name").alias("suggested_name")))
    misses = term_counts(requests).join(named, "clean_term", "left_anti")
    edits = F.least(F.lit(MOST_EDITS), F.floor(F.char_length("term") / SIGNS_PER_EDIT).cast("int"))
    terms = misses.select("clean_term", nfc_lower("clean_term").alias("term")).withColumn("allowed", edits)
    same = terms.join(names, F.col("term") == F.col("folded")).select("clean_term", "suggested_name", F.lit(0).alias("edits"))
    # Terms are few but have many places, so they are spread over all cores first.
    spread = terms.filter("allowed > 0").repartition(terms.sparkSession.sparkContext.defaultParallelism)
    near = (_meeting(spread, "term", moved=True)
            .join(_meeting(_searched(names), "folded", moved=False).drop("allowed"), "key")
            .select("clean_term", "suggested_name", F.when(F.col("allowed") == 1, F.levenshtein("term", "folded", 1))
                    .otherwise(F.levenshtein("term", "folded", MOST_EDITS)).alias("edits"))
            .filter("edits >= 0"))
    best = same.unionByName(near).groupBy("clean_term").agg(F.min(F.struct("edits", "suggested_name")).alias("best"))
    return misses.join(best, "clean_term").select("clean_term", "requests", "best.suggested_name", "best.edits")
