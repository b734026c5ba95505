"""Clients of one clinic whose names differ by a slip or two.

Comparing all names of a clinic with each other is out of the question for a
large clinic, so only names that share a key are compared.  The keys are chosen
so that no pair is missed.  Two names within a distance of two become equal if up
to two characters are deleted from each, so the keys of a name are all texts that
such deletions leave.  Long names would have too many of these.  They are cut
into three parts instead: two slips leave one part as it is, shifted by at most
two characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicshift.sinks.scratch import written

#: Most slips between two names, and characters needed for each.
MOST = 2
CHARACTERS_A_SLIP = 5
#: Up to this length names are compared by deletions, and from LONG - MOST + 1 on by parts.
LONG = 26


def cleaned(name: Column) -> Column:
    """Lower case, with each run of Unicode white space as one space and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(name), r"\p{IsWhite_Space}+", " "))


def _without_one(text: Column) -> Column:
    """All texts that are left when one character is deleted."""
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, F.length(text))))


def deletion_keys(name: Column) -> Column:
    """The name, and what is left of it after as many deletions as may count."""
    size = F.length(name)
    one = F.when(size >= CHARACTERS_A_SLIP - 1, _without_one(name)).otherwise(F.array().cast("array<string>"))
    two = F.when(size >= MOST * CHARACTERS_A_SLIP - MOST, F.flatten(F.transform(F.array_distinct(_without_one(name)), _without_one)))
    return F.array_distinct(F.concat(F.array(name), one, F.coalesce(two, F.array().cast("array<string>"))))


def _parts(size: Column) -> list[tuple[Column, Column]]:
    """Start and length of the three parts of a text of that size."""
    third = F.floor(size / (MOST + 1)).cast("int")
    return [(third * i + 1, third if i < MOST else size - third * MOST) for i in range(MOST + 1)]


def part_keys(name: Column) -> Column:
    """A long name's own parts."""
    size = F.length(name)
    return F.array(*[F.concat_ws(":", size, F.lit(i), name.substr(start, length)) for i, (start, length) in enumerate(_parts(size))])


def places_of_parts(name: Column) -> Column:
    """All texts in a long name that may be a part of one that is no longer."""
    found = []
    for shorter in range(MOST + 1):
        size = F.length(name) - shorter
        for i, (start, length) in enumerate(_parts(size)):
            for shift in range(-MOST, MOST + 1):
                at = start + shift
                found.append(F.when(at >= 1, F.concat_ws(":", size, F.lit(i), name.substr(at, length))))
    return F.array_distinct(F.array_compact(F.array(*found)))


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs of different names of one clinic that are alike: ``clinic_id,
    name_a, name_b, distance``, each pair once.  ``names`` holds distinct rows."""
    names = written(names.withColumn("n", F.monotonically_increasing_id()), "names")
    size = F.length("name")
    side = lambda frame, keys, n: frame.select(F.col("n").alias(n), F.explode(F.transform(keys, lambda k: F.xxhash64("clinic_id", k))).alias("key"))
    # A name has up to hundreds of keys, which Spark does not foresee: without the hint it would send all of them to every task.
    meeting = lambda left, right: left.hint("merge").join(right, "key").where("a != b")
    short, long = names.where(size <= LONG), names.where(size > LONG - MOST)
    met = meeting(side(short, deletion_keys(F.col("name")), "a"), side(short, deletion_keys(F.col("name")), "b")).where("a < b")
    met = met.unionByName(meeting(side(long, part_keys(F.col("name")), "a"), side(long, places_of_parts(F.col("name")), "b")))
    met = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    named = lambda n: names.select(F.col("n").alias(n), F.col("clinic_id").alias(f"clinic_{n}"), F.col("name").alias(f"name_{n}"))
    found = met.join(named("a"), "a").join(named("b"), "b").where("clinic_a = clinic_b")
    distance = F.levenshtein("name_a", "name_b", MOST)
    found = found.withColumn("distance", distance).where("distance >= 0")
    found = found.where(F.col("distance") * CHARACTERS_A_SLIP <= F.greatest(F.length("name_a"), F.length("name_b")))
    return found.select(
        F.col("clinic_a").alias("clinic_id"), F.least("name_a", "name_b").alias("name_a"), F.greatest("name_a", "name_b").alias("name_b"), "distance"
    ).distinct()


def similar_clients(owners: DataFrame, pets: DataFrame) -> DataFrame:
    """Pairs of clients of one clinic with alike names: ``clinic_id, client_a,
    client_b, distance`` of their closest names and ``shared_pets``, the number
    of pet names that both have.  Null and empty names match nothing."""
    named = owners.select("clinic_id", "client_id", cleaned(F.col("name")).alias("name")).where("name != ''").distinct()
    alike = similar_names(named.select("clinic_id", "name").distinct())
    first = named.withColumnsRenamed({"client_id": "client_a", "name": "name_a"})
    second = named.withColumnsRenamed({"client_id": "client_b", "name": "name_b"})
    equal = first.join(second, (first["clinic_id"] == second["clinic_id"]) & (F.col("name_a") == F.col("name_b")) & (F.col("client_a") < F.col("client_b")))
    equal = equal.select(first["clinic_id"], "client_a", "client_b", F.lit(0).alias("distance"))
    close = alike.join(first, ["clinic_id", "name_a"]).join(second, ["clinic_id", "name_b"]).where("client_a != client_b")
    close = close.select("clinic_id", F.least("client_a", "client_b").alias("client_a"), F.greatest("client_a", "client_b").alias("client_b"), "distance")
    pairs = equal.unionByName(close).groupBy("clinic_id", "client_a", "client_b").agg(F.min("distance").alias("distance"))

    animals = pets.select("clinic_id", "client_id", cleaned(F.col("name")).alias("pet")).where("pet != ''").distinct()
    of_first = pairs.join(animals.withColumnRenamed("client_id", "client_a"), ["clinic_id", "client_a"])
    shared = of_first.join(animals.withColumnRenamed("client_id", "client_b"), ["clinic_id", "client_b", "pet"])
    shared = shared.groupBy("clinic_id", "client_a", "client_b").agg(F.count(F.lit(1)).alias("shared_pets"))
    return pairs.join(shared, ["clinic_id", "client_a", "client_b"], "left").select(
        "clinic_id", "client_a", "client_b", "distance", F.coalesce("shared_pets", F.lit(0).cast("long")).alias("shared_pets")
    )
