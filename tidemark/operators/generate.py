"""Distributed generators for the course database, for load tests at any size.

Each generator starts from ``spark.range`` (split into as many partitions as
asked) and derives every value from the row id with a keyed hash, so the
output is the same whatever the partitioning and can be regenerated exactly.
Draws:

* first name: entry ``floor(u * 200) + 1`` of a 150-entry list (1-based; past
  the end gives NULL, so about a quarter are NULL);
* surname: entry ``2 + round(u * 200)`` of the same kind of list;
* course ``(level - 1) * subjects + position``, labelled ``<subject> <level>``;
* enrolment: a time up to 365 days before ``as_of``, a student
  ``1 + round(u * (students - 1))``, status ``u < 0.5``;
* connection: a student as above, a course ``1 + round(u * (courses - 1))``,
  a time up to 365 days before ``as_of``.

Float-to-integer conversions round half to even (``rint``).
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import DAY_US, ntz_from_micros

NAME_DRAWS = 200  # names are drawn from 1..200 (or 2..202) over a 150-entry list

# Our own course subjects, 45 of them (the catalogue has 45 subjects x 20 levels).
SUBJECTS = [
    "Astronomy", "Botany", "Cartography", "Ceramics", "Cryptography", "Dance", "Ecology",
    "Epidemiology", "Ethics", "Etymology", "Forestry", "Genetics", "Geology", "Glaciology",
    "Heraldry", "Horticulture", "Hydrology", "Immunology", "Journalism", "Kinesiology",
    "Lexicography", "Logic", "Metallurgy", "Meteorology", "Mineralogy", "Musicology",
    "Mycology", "Navigation", "Neuroscience", "Numismatics", "Oceanography", "Ornithology",
    "Paleontology", "Pharmacology", "Phonetics", "Photography", "Rhetoric", "Robotics",
    "Seismology", "Sculpture", "Topology", "Toxicology", "Typography", "Viticulture", "Zoology",
]

# Syllables our name lists are built from (see ``name_list``).
NAME_ONSETS = ["Ba", "Ce", "Da", "Fe", "Ga", "Hi", "Jo", "Ka", "Le", "Mi", "No", "Pa", "Ri", "Sa", "Te"]
NAME_ENDINGS = ["lin", "ron", "mas", "vie", "det", "nor", "ric", "sel", "ta", "zo"]


def name_list(size: int = 150, repeats: int = 2) -> list[str]:
    """``size`` names from syllable pairs, the last ``repeats`` repeating earlier ones."""
    distinct = [a + b for a, b in itertools.product(NAME_ONSETS, NAME_ENDINGS)][: size - repeats]
    return distinct + distinct[:repeats]


def uniform(row_id: Column, salt: str) -> Column:
    """A uniform draw in [0, 1) from a row id: the first 13 hex digits of md5("salt:id") over 2^52."""
    digits = F.substring(F.md5(F.concat(F.lit(f"{salt}:"), row_id.cast("string"))), 1, 13)
    return F.conv(digits, 16, 10).cast("bigint").cast("double") / F.lit(float(2**52))


def to_int(x: Column) -> Column:
    """Float to integer rounding half to even."""
    return F.rint(x).cast("bigint")


def pick(values: list[str], one_based_index: Column) -> Column:
    """1-based lookup; NULL outside the list."""
    return F.try_element_at(F.array(*[F.lit(v) for v in values]), one_based_index.cast("int"))


def time_before(as_of: dt.datetime, u: Column, days: int = 365) -> Column:
    """``as_of`` minus ``u`` times ``days`` days, as a wall-clock TIMESTAMP_NTZ."""
    base_us = int((as_of.replace(tzinfo=None) - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
    return ntz_from_micros(F.lit(base_us) - F.rint(u * F.lit(float(days * DAY_US))).cast("bigint"))


def generate_series(spark: SparkSession, lo: int, hi: int, partitions: int | None = None) -> DataFrame:
    """Integers lo..hi, both included, as column ``id``."""
    return spark.range(lo, hi + 1, 1, partitions)


def generate_students(
    spark: SparkSession,
    n: int,
    seed: str = "students",
    first_names: list[str] | None = None,
    last_names: list[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` students with ids 1..n; about 25% of first names and 26% of surnames are NULL."""
    first = first_names or name_list()
    last = last_names or name_list()
    ids = generate_series(spark, 1, n, partitions)
    return ids.select(
        F.col("id").alias("id_etu"),
        pick(first, F.floor(uniform(F.col("id"), f"{seed}:prenom") * NAME_DRAWS) + 1).alias("prenom"),
        pick(last, to_int(uniform(F.col("id"), f"{seed}:nom") * NAME_DRAWS) + 2).alias("nom"),
    )


def generate_courses(spark: SparkSession, subjects: list[str] | None = None, levels: int = 20) -> DataFrame:
    """One course per (level, subject): id ``(level - 1) * subjects + position``, label ``<subject> <level>``."""
    subjects = subjects or SUBJECTS
    k = len(subjects)
    ids = generate_series(spark, 1, k * levels, 1)
    position = F.pmod(F.col("id") - 1, F.lit(k)) + 1
    level = F.floor((F.col("id") - 1) / F.lit(k)) + 1
    return ids.select(
        F.col("id").alias("id_cours"),
        F.concat(pick(subjects, position), F.lit(" "), level.cast("string")).alias("matiere"),
    )


def generate_enrolments(
    spark: SparkSession, n: int, n_students: int, as_of: dt.datetime, seed: str = "enrolments", partitions: int | None = None
) -> DataFrame:
    """``n`` enrolments of random students at random times in the year before ``as_of``."""
    ids = generate_series(spark, 1, n, partitions)
    return ids.select(
        time_before(as_of, uniform(F.col("id"), f"{seed}:date")).alias("date_insc"),
        (to_int(uniform(F.col("id"), f"{seed}:student") * (n_students - 1)) + 1).alias("id_etu_fk"),
        (uniform(F.col("id"), f"{seed}:status") < 0.5).alias("status"),
    )


def generate_connections(
    spark: SparkSession,
    n: int,
    n_students: int,
    n_courses: int,
    as_of: dt.datetime,
    seed: str = "connections",
    partitions: int | None = None,
) -> DataFrame:
    """``n`` connections of random students to random courses in the year before ``as_of``."""
    ids = generate_series(spark, 1, n, partitions)
    return ids.select(
        (to_int(uniform(F.col("id"), f"{seed}:student") * (n_students - 1)) + 1).alias("id_etu_fk"),
        (to_int(uniform(F.col("id"), f"{seed}:course") * (n_courses - 1)) + 1).alias("id_cours_fk"),
        time_before(as_of, uniform(F.col("id"), f"{seed}:date")).alias("date_log"),
    )

