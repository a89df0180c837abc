"""Join names that score high in similarity, without comparing all of them.

The similarity of two names falls with the characters that have to be deleted from
both until they are equal.  A minimum score allows few of these *edits*: for 95, one
in about 18 characters of both names together.  So names are joined on what two
similar ones must share:

* Up to two edits: each name also stands under every text that is left when one
  or two of its characters are deleted.  Similar names meet in one of these texts, and
  few others do, however common their parts are.
* Longer names: the shorter one is cut into one piece more than there can be edits.
  At least one piece lies unchanged in the longer name, at nearly the same place.

Names that meet are scored, so the result is exact.
"""

from __future__ import annotations

from math import floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyflow.functions.similarity import similarity
from policyflow.session import materialize

SHORT_EDITS = 2
PLACES = 16
# Pieces of names beyond this length are as long as those of names this long.
SEARCHED_LENGTHS = 2_000


def _per_character(min_score: int) -> float:
    """Edits that each character of a pair allows, so that it still rounds to the score."""
    return (100.5 - min_score) / 100 + 1e-9


def _most_edits(length: Column | int, per: float) -> Column | int:
    """Edits at most allowed between a name of ``length`` and a longer one."""
    if isinstance(length, int):
        return floor(per * (length + floor(length * (1 + per) / (1 - per))))
    return F.floor(per * (length + F.floor(length * (1 + per) / (1 - per)))).cast("int")


def _without_one(text: Column) -> Column:
    """All texts left when one character is deleted."""
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(
        F.substring(text, 1, i - 1), F.substring(text, i + 1, F.length(text))))


def _deletions(name: Column, per: float) -> Column:
    """The name and what is left after as many deletions as one side of a short pair may need."""
    length = F.length(name)
    one = F.when(2 * length - 1 >= 1 / per, _without_one(name)).otherwise(F.array().cast("array<string>"))
    two = F.when(2 * length - 2 >= 2 / per, F.flatten(F.transform(one, _without_one))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(F.array(name), one, two))


def similar_pairs(names: DataFrame, min_score: int = 95) -> DataFrame:
    """Pairs of different names of one group that score at least ``min_score``.

    ``names`` has a unique long ``id``, a ``scope`` and a ``name``; a null scope is a scope of its own,
    and null or empty names match nothing.  Returns (id_a, id_b, score), the smaller name in binary
    order first.  Every pair is found.
    """
    per = _per_character(min_score)
    # From this joint length on, a pair may have more than SHORT_EDITS edits.
    long_pair = floor((SHORT_EDITS + 1) / per)
    shortest = next(n for n in range(1, 10_000) if n + floor(n * (1 + per) / (1 - per)) >= long_pair)
    size = min(n // (_most_edits(n, per) + 1) for n in range(shortest, SEARCHED_LENGTHS))
    name, length = F.col("name"), F.length("name")
    names = names.where(length > 0)

    def met(kind: str, tokens: Column) -> DataFrame:
        """One row per token; a token is hashed with the scope, and equal hashes only add pairs to score.

        There are many more tokens than names, so their joins ask for a merge: by the size of
        the names alone, all tokens would be sent to the driver and to every executor.
        """
        hashed = F.array_distinct(F.transform(tokens, lambda t: F.xxhash64(F.coalesce("scope", F.lit("\0")), t)))
        return chosen.select(F.col("id").alias(f"id_{kind}"), length.alias(f"length_{kind}"), F.explode(hashed).alias("token"))

    near = F.abs(F.col("length_x") - F.col("length_y")) <= per * (F.col("length_x") + F.col("length_y"))
    chosen = names.where(length <= long_pair // 2 + SHORT_EDITS)
    texts = _deletions(name, per)
    short = met("x", texts).join(met("y", texts).hint("merge"), "token").where((F.col("id_x") < F.col("id_y")) & near)

    chosen = names.where(length >= shortest)
    edits = _most_edits(length, per)
    pieces = F.transform(F.sequence(F.lit(0), edits), lambda i: F.floor(i * length / (edits + 1)).cast("int"))
    pieces = F.transform(pieces, lambda at: F.struct(F.floor(at / PLACES).alias("place"), F.substring(name, at + 1, F.lit(size)).alias("piece")))
    shift = F.floor(2 * per * length).cast("int")
    places = lambda at: F.sequence(F.floor((at - shift) / PLACES), F.floor((at + shift) / PLACES))
    grams = F.flatten(F.transform(F.sequence(F.lit(0), length - size), lambda at: F.transform(
        places(at), lambda place: F.struct(place.alias("place"), F.substring(name, at + 1, F.lit(size)).alias("piece")))))
    long = met("x", pieces).join(met("y", grams).hint("merge"), "token").where(
        (F.col("id_x") != F.col("id_y")) & (F.col("length_x") <= F.col("length_y")) & near)

    pairs = short.select("id_x", "id_y").unionAll(long.select(F.least("id_x", "id_y"), F.greatest("id_x", "id_y"))).distinct()
    # Pairs are small but slow to score: an even share for every task.
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = materialize(pairs.repartition(tasks, "id_x", "id_y"), "name-pairs")
    for side in "xy":
        pairs = pairs.join(names.select(F.col("id").alias(f"id_{side}"), F.col("name").alias(side)), f"id_{side}")
    # Replacing a letter is one step of the Levenshtein distance and two edits, so that distance is never above the edits.
    close = F.levenshtein("x", "y") <= per * (F.length("x") + F.length("y"))
    scored = pairs.where((F.col("x") != F.col("y")) & close).withColumn("score", similarity("x", "y")).where(F.col("score") >= min_score)
    return scored.select(F.when(F.col("x") < F.col("y"), F.col("id_x")).otherwise(F.col("id_y")).alias("id_a"),
                         F.when(F.col("x") < F.col("y"), F.col("id_y")).otherwise(F.col("id_x")).alias("id_b"), "score")
