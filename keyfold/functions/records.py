"""Record rules.

Each rule reads one decoded text line and adds typed fields plus a ``reason``
column that is null for an accepted line and names the failed check otherwise.

The rules are applied as a few stacked projections rather than one nested
expression: an intermediate (the split line, the clock field, the parsed
hour) is computed once per row and referenced by name afterwards. Catalyst
does not merge projections when that would evaluate a non-trivial expression
more than once, so every step stays inside one whole-stage-codegen span.

Ticket line:  ``ticket_no,flight_id,fare_class,amount``  (0-based comma fields)
Pickup line:  ``M/D/YYYY,h:mm:ss AM," <address>, <code>",,,``
Word line:    words separated by single spaces
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions.text import WHITESPACE_CLASS, col_of, field, split_literal, strip_whitespace

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent; surrounding white space allowed.
DECIMAL_PATTERN = (
    "^" + WHITESPACE_CLASS + "*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?"
    + WHITESPACE_CLASS + "*$"
)
# An integer: optional sign and decimal digits; surrounding white space allowed.
INTEGER_PATTERN = "^" + WHITESPACE_CLASS + "*[+-]?[0-9]+" + WHITESPACE_CLASS + "*$"

TICKET_MIN_FIELDS = 4
PICKUP_MIN_FIELDS = 3


def parse_decimal(c: str | Column) -> Column:
    """Text to double when it is a decimal number, else null (never raises)."""
    c = col_of(c)
    return F.when(c.rlike(DECIMAL_PATTERN), strip_whitespace(c).try_cast("double"))


def parse_integer(c: str | Column) -> Column:
    """Text to int when it is an integer in range, else null (never raises)."""
    c = col_of(c)
    return F.when(c.rlike(INTEGER_PATTERN), strip_whitespace(c).try_cast("int"))


def clock_marker(clock: str | Column) -> Column:
    """The piece of a clock text between its first and second space."""
    return field(split_literal(clock, " "), 1)


def clock_hour_text(clock: str | Column) -> Column:
    """The text before the first colon of the piece before the first space."""
    return F.substring_index(F.substring_index(col_of(clock), " ", 1), ":", 1)


def adjust_hour(hour: str | Column, marker: str | Column, has_space: str | Column) -> Column:
    """12-hour clock to hour of day: exactly ``PM`` adds 12 unless the hour is 12,
    exactly ``AM`` turns 12 into 0, other markers leave the hour; no range check
    (``13:00:00 PM`` gives 25). Null without a space in the clock text."""
    hour, marker, has_space = col_of(hour), col_of(marker), col_of(has_space)
    adjusted = (
        F.when((marker == "PM") & (hour != 12), hour + 12)
        .when((marker == "AM") & (hour == 12), F.lit(0))
        .otherwise(hour)
    )
    return F.when(has_space, adjusted).cast("int")


def with_hour_of_day(df: DataFrame, clock: str, out: str = "pickup_hour") -> DataFrame:
    """Adds the hour of day of a clock text column (null when it cannot be read)."""
    staged = df.withColumns({
        "_hour": parse_integer(clock_hour_text(clock)),
        "_marker": clock_marker(clock),
        "_space": F.instr(F.col(clock), " ") > 0,
    })
    return staged.withColumn(out, adjust_hour("_hour", "_marker", "_space")).drop("_hour", "_marker", "_space")


def with_ticket_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Ticket rule: adds flight, fare_class (field 2 as written), amount (field 3
    as a decimal number) and reason.

    A null line, fewer than four fields or an amount that is not a decimal
    number rejects the record; extra fields are ignored.
    """
    carried = lines.columns
    parts = lines.withColumn("_parts", split_literal(line_col, ","))
    fields = parts.select(
        *carried,
        F.size("_parts").alias("_nf"),
        field(F.col("_parts"), 1).alias("flight"),
        field(F.col("_parts"), 2).alias("fare_class"),
        field(F.col("_parts"), 3).alias("_raw_amount"),
    )
    typed = fields.withColumn("amount", parse_decimal("_raw_amount"))
    line = F.col(line_col)
    reason = (
        F.when(line.isNull(), F.lit("null value"))
        .when(F.col("_nf") < TICKET_MIN_FIELDS, F.lit("fewer than 4 comma fields"))
        .when(F.col("amount").isNull(), F.lit("amount is not a decimal number"))
    )
    return evaluate_once(typed.select(*carried, "flight", "fare_class", "amount", reason.alias("reason")))


def with_pickup_fields(lines: DataFrame, line_col: str = "line", quote_aware: bool = False) -> DataFrame:
    """Pickup rule: adds clock, pickup_hour (from field 1), loc (field 2 minus its
    first two characters) and reason.

    A null line, fewer than three fields, no space in field 1 or an hour that
    is not an integer rejects the record. The location keeps whatever follows
    the first two characters, so an unquoted address loses two real letters.

    With ``quote_aware`` the line is read as CSV instead: the quoted address
    is one field, and the location is that address up to its first comma
    with leading spaces removed (an empty address gives ''). This gives other
    location keys on dirty lines, so it is not the default.
    """
    carried = lines.columns
    parts = lines.withColumn("_parts", split_literal(line_col, ","))
    if quote_aware:
        parts = parts.withColumn("_csv", F.from_csv(F.col(line_col), "d string, t string, a string",
                                                    {"mode": "PERMISSIVE"}))
        clock = F.col("_csv.t")
        loc = F.coalesce(F.ltrim(F.substring_index(F.col("_csv.a"), ",", 1)), F.lit(""))
    else:
        clock = field(F.col("_parts"), 1)
        loc = F.substr(field(F.col("_parts"), 2), F.lit(3))
    fields = parts.select(
        *carried,
        F.size("_parts").alias("_nf"),
        clock.alias("clock"),
        loc.alias("loc"),
    )
    timed = with_hour_of_day(fields, "clock", "pickup_hour")
    line = F.col(line_col)
    reason = (
        F.when(line.isNull(), F.lit("null value"))
        .when(F.col("_nf") < PICKUP_MIN_FIELDS, F.lit("fewer than 3 comma fields"))
        .when(F.instr(F.col("clock"), " ") == 0, F.lit("no space in clock field"))
        .when(F.col("pickup_hour").isNull(), F.lit("hour is not an integer"))
    )
    return evaluate_once(timed.select(*carried, "clock", "pickup_hour", "loc", reason.alias("reason")))


def with_unmarked_hours(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The pickup rule for clock texts of the 24-hour clock, which have no marker.

    Adds pickup_hour, loc and readable: true for a line of three or more fields with no
    space in field 1 and an integer from 0 to 23 before its first colon.
    """
    parts = split_literal(line_col, ",")
    clock = field(parts, 1)
    hour = parse_integer(clock_hour_text(clock))
    readable = (F.size(parts) >= PICKUP_MIN_FIELDS) & (F.instr(clock, " ") == 0) & hour.between(0, 23)
    return lines.withColumns({
        "pickup_hour": hour, "loc": F.substr(field(parts, 2), F.lit(3)), "readable": F.coalesce(readable, F.lit(False))})


def evaluate_once(df: DataFrame) -> DataFrame:
    """Pass rows through a one-element generator so later filters stay above the parse.

    A filter on a parsed column (``reason IS NULL``) would otherwise be pushed
    below the projections and inlined, evaluating the whole rule once more
    inside the filter. A filter that reads a generator's output cannot be
    pushed below the generator, and the generator runs inside the same
    whole-stage-codegen span, so this costs almost nothing.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def words(line: str | Column) -> Column:
    """Word rule: split at every single space, keeping empty pieces."""
    return split_literal(line, " ")
