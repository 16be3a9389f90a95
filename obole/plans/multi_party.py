"""Donors who give to multiple parties within one fiscal year, in one snapshot.

All results derive from one aggregate with a few fixed-width columns per party. It needs no join
back to the gifts, and its size per donor does not depend on how many rows the donor has.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    format_string,
    get,
    lit,
    raise_error,
    repeat,
    substr,
    when,
)

from obole.columns import AMOUNT, DONOR_KEY, PARTY_NO, YEAR
from obole.functions.arithmetic import safe_divide, sum_strict
from obole.functions.evaluation import MAX_STRING_BYTES
from obole.operators.ordering import top_rows
from obole.plans.register import Register
from obole.roster import Roster

MIN_AMOUNT = 50
MIN_PARTIES = 2
TOP_COMBINATIONS = 100


def rows_per_year(snapshot: Register) -> DataFrame:
    """Count gifts per fiscal year; unparseable years are grouped under null."""
    return snapshot.gifts.groupBy(YEAR).agg(F.count("*").alias("n"))


def distinct_donors(snapshot: Register) -> DataFrame:
    """Return the distinct (name, postal code) pairs, compared exactly."""
    return snapshot.gifts.select(*DONOR_KEY).distinct()


@dataclass(frozen=True, eq=False)
class MultiPartyYears:
    """Donor-years with a gift meeting the amount threshold to each of several parties.

    The threshold only selects donor-years. Their amounts and labels cover all of their gifts.
    """

    rows: DataFrame
    roster: Roster

    @classmethod
    def find(
        cls,
        snapshot: Register,
        min_amount: int = MIN_AMOUNT,
        min_parties: int = MIN_PARTIES,
    ) -> "MultiPartyYears":
        """Find qualifying donor-years. ``min_amount`` applies to single gifts, not their sum."""
        party = col(PARTY_NO)
        amount = col(AMOUNT)
        roster = snapshot.roster
        qualifying_flags = [
            F.max(when((party == number) & (amount >= min_amount), 1).otherwise(0))
            for number in roster.numbers
        ]
        code_filters = [
            party.isin(numbers) for numbers in roster.numbers_by_code.values()
        ]
        donor_years = snapshot.gifts.groupBy(*DONOR_KEY, YEAR).agg(
            sum(qualifying_flags, lit(0)).cast("long").alias("n"),
            array(*map(count_if, code_filters)).alias("row_counts"),
            array(*[sum_strict(amount, cond) for cond in code_filters]).alias(
                "amounts"
            ),
        )
        return cls(donor_years.filter(col("n") >= min_parties), roster)

    def years(self) -> DataFrame:
        """Return each donor-year with ``n``, the number of qualifying parties."""
        return self.rows.select(*DONOR_KEY, YEAR, "n")

    def donors(self) -> DataFrame:
        """Return the distinct donors who qualify in any year."""
        return self.rows.select(*DONOR_KEY).distinct()

    def amounts(self) -> DataFrame:
        """Return each donor-year with one amount column per party, named by its code."""
        columns = [
            col("amounts")[index].alias(code.lower())
            for index, code in enumerate(self.roster.numbers_by_code)
        ]
        return self.rows.select(*DONOR_KEY, YEAR, "n", *columns)

    def labels(self) -> DataFrame:
        """Label each donor-year with the sorted party codes of its gifts, such as ``ABO-UV-UV``."""
        return self.rows.select(*DONOR_KEY, YEAR, self._label())

    def top_combinations(self, limit: int = TOP_COMBINATIONS) -> DataFrame:
        """Return the top ``limit`` labels overall, by year and then frequency, both descending."""
        label_counts = (
            self.rows.groupBy(YEAR, "row_counts")
            .agg(F.count("*").alias("n"))
            .select(YEAR, self._label(), "n")
        )
        return top_rows(
            label_counts, [desc_nulls_last(YEAR), desc("n"), "paires"], limit
        )

    def _label(self) -> Column:
        """Build the label from counts after aggregation, which avoids collecting rows.

        A label over Spark's string size limit raises an error; ``rows`` still has ``row_counts``.
        """
        codes = enumerate(self.roster.numbers_by_code)
        counts = {f"-{code}": col("row_counts")[index] for index, code in codes}
        n_bytes = sum(
            (count * len(code.encode()) for code, count in counts.items()), lit(0)
        )
        joined = concat(
            *[repeat(lit(code), n.cast("int")) for code, n in counts.items()]
        )
        message = format_string(
            "a party label of %d bytes does not fit in a string", n_bytes
        )
        label = when(n_bytes <= MAX_STRING_BYTES, substr(joined, lit(2)))
        return label.otherwise(raise_error(message)).alias("paires")


def compute_party_overlap(snapshot: Register) -> DataFrame:
    """Compute distinct donor counts and Jaccard similarity per year and pair of parties."""
    roster = snapshot.roster
    party_flags = [bool_or(col(PARTY_NO) == number) for number in roster.numbers]
    donors_per_set = (
        snapshot.gifts_with_year.groupBy(*DONOR_KEY, YEAR)
        .agg(array(*party_flags).cast("array<boolean>").alias("backs"))
        .groupBy(YEAR, "backs")
        .count()
    )
    pairs = lit([list(pair) for pair in combinations(roster.numbers, 2)])
    a, b = col("pair")[0], col("pair")[1]
    in_a, in_b = get("backs", a), get("backs", b)

    def count_donors(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        donors_per_set.withColumn("pair", explode(pairs.cast("array<array<int>>")))
        .groupBy(YEAR, roster.name(a).alias("party_a"), roster.name(b).alias("party_b"))
        .agg(
            count_donors(in_a).alias("donors_a"),
            count_donors(in_b).alias("donors_b"),
            count_donors(in_a & in_b).alias("donors_both"),
            safe_divide(count_donors(in_a & in_b), count_donors(in_a | in_b)).alias(
                "jaccard"
            ),
        )
        .filter((col("donors_a") > 0) & (col("donors_b") > 0))
    )


def _load_multi_party_years(spark: SparkSession, data_dir: str) -> MultiPartyYears:
    return MultiPartyYears.find(Register.load(spark, data_dir).latest())


def query_rows_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the latest snapshot's cleaned gifts per fiscal year."""
    return rows_per_year(Register.load(spark, data_dir).latest())


def query_distinct_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct donors in the latest snapshot."""
    return distinct_donors(Register.load(spark, data_dir).latest())


def query_multi_party_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the donor-years with a gift of 50 or more to each of at least two parties."""
    return _load_multi_party_years(spark, data_dir).years()


def query_multi_party_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the donors with qualifying gifts to multiple parties within any one year."""
    return _load_multi_party_years(spark, data_dir).donors()


def query_multi_party_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total amounts for each multi-party donor-year, with one column per party."""
    return _load_multi_party_years(spark, data_dir).amounts()


def query_party_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each multi-party donor-year, labelled with its sorted party codes."""
    return _load_multi_party_years(spark, data_dir).labels()


def query_party_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly donor overlap for each pair of parties."""
    return compute_party_overlap(Register.load(spark, data_dir).latest())
