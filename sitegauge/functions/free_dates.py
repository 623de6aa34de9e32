"""Free-form date parsing. Candidate formats are inferred from each string's fields and separators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = "january february march april may june july august september october november december".split()

# Each regex has five capture groups: three date fields and the two separators between them.
_SEPARATED_DATE_REGEX = (
    r"([a-z]{3,9}|\d{1,4})([-/. ]|\. )([a-z]{3,9}|\d\d?)([-/. ]|[.,] )(\d{1,4})"
)
_COMPACT_DATE_REGEX = r"(19\d\d|20\d\d)()(\d\d)()(\d\d)"

# Five more groups: hour, minute, second, fraction (up to six digits) and AM/PM. Time zone offsets are ignored.
_TIME_REGEX = r"(?:[ t](\d\d?):([0-5]\d)(?::([0-5]\d)(?:(\.\d{1,6})\d*)?)?(?: ?(?:([ap]m)|z|[+-][01]\d:?[0-5]\d))?)?"

# 0-based group indices of (year, month, day) for each supported field order.
_FIELD_ORDERS = ((0, 2, 4), (4, 2, 0), (4, 0, 2))


def parse_date_candidates(text: Column, pivot_year: Column) -> Column:
    """Return a map from each format that parses ``text``, such as ``d MMM yyyy``, to the resulting timestamp.

    Case and surrounding spaces are ignored. Two-digit years resolve to the 100 years starting at ``pivot_year``.
    """
    matches = []
    for date_regex in (_SEPARATED_DATE_REGEX, _COMPACT_DATE_REGEX):
        pattern = rf"(?i)\A *{date_regex}{_TIME_REGEX} *\z"
        replacement = "|".join(f"${group}" for group in range(1, 11))
        matches.append(
            F.when(
                text.rlike(pattern),
                F.split(F.lower(F.regexp_replace(text, pattern, replacement)), r"\|"),
            )
        )

    def build_candidates(parts: Column) -> Column:
        return F.array(
            *[_parse_candidate(parts, *order, pivot_year) for order in _FIELD_ORDERS]
        )

    candidates = F.flatten(
        F.transform(F.array_compact(F.array(F.coalesce(*matches))), build_candidates)
    )
    return F.map_from_entries(
        F.filter(candidates, lambda candidate: F.year(candidate["moment"]) >= 1)
    )


def _parse_candidate(
    parts: Column, year_index: int, month_index: int, day_index: int, pivot_year: Column
) -> Column:
    """Parse one field order into a struct of format (``layout``) and timestamp (``moment``, null if invalid)."""
    int_parts = {index: parts[index].try_cast("int") for index in (0, 2, 4, 5, 6)}
    year_length = F.length(parts[year_index])
    raw_year = int_parts[year_index]
    year = F.when(year_length == 4, raw_year).when(
        year_length == 2, pivot_year + F.pmod(raw_year - pivot_year, 100)
    )
    month_names = F.split(
        F.lit(" ".join(f"{name} {name[:3]}" for name in MONTH_NAMES)), " "
    )
    month = F.coalesce(
        int_parts[month_index],
        F.ceil(F.array_position(month_names, parts[month_index]) / 2).cast("int"),
    )
    day = F.when(F.length(parts[day_index]) <= 2, int_parts[day_index])

    hour_from_ampm = int_parts[5] % 12 + F.when(parts[9] == "pm", 12).otherwise(0)
    hour = F.when(parts[9] == "", F.coalesce(int_parts[5], F.lit(0))).when(
        int_parts[5].between(1, 12), hour_from_ampm
    )
    second = F.concat(F.lit("0"), parts[7], parts[8]).cast("decimal(8, 6)")
    timestamp = F.try_make_timestamp_ntz(
        year, month, day, hour, F.coalesce(int_parts[6], F.lit(0)), second
    )

    month_code = F.when(int_parts[month_index].isNull(), "MMM").otherwise("M")
    codes = {
        year_index: F.repeat(F.lit("y"), year_length),
        month_index: month_code,
        day_index: F.lit("d"),
    }
    return F.struct(
        F.concat(codes[0], parts[1], codes[2], parts[3], codes[4]).alias("layout"),
        timestamp.alias("moment"),
    )
