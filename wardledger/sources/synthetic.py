"""Generate synthetic facility records for demos and load tests.

Values are derived from a hash of the seed, snapshot date and facility number, so records are
deterministic regardless of partitioning or task retries.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.facilities.quality import ID_DIGITS, ID_PREFIX
from wardledger.facilities.states import US_STATES
from wardledger.functions.text import lookup, format_padded_label

SEED = 42

# Sample services, laboratories, certifications and accrediting bodies (with their ID prefixes).
SERVICES = (
    "Primary Care",
    "Pediatrics",
    "Radiology",
    "Emergency Care",
    "Surgery",
    "Cardiology",
    "Orthopedics",
    "Maternity",
    "Oncology",
    "Laboratory",
    "Dermatology",
    "Gastroenterology",
)
LAB_NAMES = (
    "Hematology Lab",
    "Microbiology Lab",
    "Clinical Chemistry Lab",
    "Pathology Lab",
    "Molecular Diagnostics Lab",
)
CERTIFICATIONS = ("CLIA", "CAP")
ACCREDITING_BODIES = {"Joint Commission": "JC", "NCQA": "NCQA"}

# Components of synthetic city and street names.
_NAME_STEMS = (
    "Alder",
    "Birch",
    "Cedar",
    "Elm",
    "Fern",
    "Hazel",
    "Laurel",
    "Maple",
    "Rowan",
    "Willow",
)
_TOWN_SUFFIXES = (
    "brook",
    "dale",
    "field",
    "ford",
    "haven",
    "mont",
    "ridge",
    "ton",
    "wick",
)
_STREET_TYPES = ("Avenue", "Lane", "Road", "Street")


def generate_facilities(
    spark: SparkSession,
    count: int,
    snapshot: date,
    seed: int = SEED,
    start_index: int = 1,
) -> DataFrame:
    """Generate `count` valid records for one snapshot, with consecutive IDs from `start_index`."""
    if count < 1 or start_index < 1:
        raise ValueError("count and start_index must be at least 1")
    numbers_df = spark.range(start_index, start_index + count).toDF("number")
    return _generate_records(
        numbers_df.withColumn("snapshot_date", F.lit(snapshot)), seed
    )


def _generate_records(keys_df: DataFrame, seed: int) -> DataFrame:
    """Generate one valid record per facility `number` and `snapshot_date` in `keys_df`."""
    dice = _Dice(F.lit(seed), F.col("snapshot_date"), F.col("number"))
    city = F.concat(
        dice["town"].one_of(_NAME_STEMS), dice["ending"].one_of(_TOWN_SUFFIXES)
    )
    address_parts = dice["house"].between(1, 9999), dice["street"].one_of(_NAME_STEMS)
    location = F.struct(
        F.concat_ws(" ", *address_parts, dice["kind"].one_of(_STREET_TYPES)).alias(
            "address"
        ),
        city.alias("city"),
        dice["state"].one_of(list(US_STATES)).alias("state"),
        format_padded_label("", dice["zip"].between(501, 99950), 5).alias("zip"),
    )
    return keys_df.select(
        format_padded_label(ID_PREFIX, F.col("number"), ID_DIGITS).alias("facility_id"),
        F.concat(city, F.lit(" Medical Center")).alias("facility_name"),
        location.alias("location"),
        dice["staff"].between(20, 1000).cast("bigint").alias("employee_count"),
        dice["services"].some_of(SERVICES, 1, 6).alias("services"),
        dice["labs"].several(_generate_lab, 0, 2).alias("labs"),
        dice["accreditations"]
        .several(_generate_accreditation, 1, 2)
        .alias("accreditations"),
        "snapshot_date",
    )


class _Dice:
    """A deterministic, hash-based random generator. Indexing by a salt derives an independent one."""

    def __init__(self, *state: Column):
        self._state = state

    def __getitem__(self, salt: Column | str | int) -> "_Dice":
        return _Dice(*self._state, F.lit(salt))

    def between(self, low: int, high: int) -> Column:
        return F.pmod(F.xxhash64(*self._state), F.lit(high - low + 1)).cast("int") + low

    def one_of(self, values: Sequence[str]) -> Column:
        return F.get(F.lit(list(values)), self.between(0, len(values) - 1))

    def some_of(self, values: Sequence[str], min_size: int, max_size: int) -> Column:
        keyed_values = F.transform(
            F.lit(list(values)),
            lambda value: F.struct(self[value].between(0, 2**30), value.alias("value")),
        )
        return F.sort_array(
            F.slice(
                F.sort_array(keyed_values)["value"], 1, self.between(min_size, max_size)
            )
        )

    def several(
        self,
        generate_element: Callable[["_Dice"], Column],
        min_size: int,
        max_size: int,
    ) -> Column:
        elements = F.array(
            *(generate_element(self[index]) for index in range(max_size))
        )
        return F.slice(elements, 1, self.between(min_size, max_size))


def _generate_lab(dice: _Dice) -> Column:
    return F.struct(
        dice["name"].one_of(LAB_NAMES).alias("lab_name"),
        dice["certifications"].some_of(CERTIFICATIONS, 1, 2).alias("certifications"),
    )


def _generate_accreditation(dice: _Dice) -> Column:
    body = dice["body"].one_of(list(ACCREDITING_BODIES))
    id_suffix = dice["number"].between(100, 999)
    expiry_date = F.date_add("snapshot_date", dice["term"].between(-90, 900))
    return F.struct(
        body.alias("accreditation_body"),
        F.concat(lookup(body, ACCREDITING_BODIES), id_suffix).alias("accreditation_id"),
        expiry_date.cast("string").alias("valid_until"),
    )
