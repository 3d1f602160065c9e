"""Parse and validate raw CSV export lines into a typed wide history keyed by ``customer_id``.

The input schema is ``file_name, line_no, line_text``. Column order and count vary between files, so
each header is parsed into an array of field positions and joined to its file's lines. There is no
limit on the number or size of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailclock.functions.features import is_finite
from mailclock.operators.columns import pin_column
from mailclock.operators.joins import join_summary
from mailclock.operators.ordering import with_row_id
from mailclock.schema import CLOCK_COLUMNS, EXPORT_TYPES, MAX_SLOTS
from mailclock.sources.scratch import ScratchDir

_NUMBER_FORMATS = {
    "DOUBLE": r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z",
    "INT": r"^[+-]?[0-9]++\z",
}


def _is_data_line() -> Column:
    return (F.col("line_no") != 1) & (F.col("line_text") != "")


def _parse_slot_numbers(prefix: str) -> Column:
    """Extract the distinct slot numbers from the header columns named ``<prefix><number>``."""
    matches = F.filter(
        "names", lambda name: name.rlike(rf"^{prefix}(?:0|[1-9][0-9]?)\z")
    )
    return F.array_distinct(
        F.transform(matches, lambda name: name.substr(3, 2).cast("int"))
    )


def parse_header_layouts(lines: DataFrame) -> DataFrame:
    """Return one row per header with its column counts, validity flag and field positions.

    ``positions`` has one entry per column of the wide history: the 1-based field position, or 0
    for a slot that is missing from the file.
    """

    def build_slot_names(prefix: str) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(MAX_SLOTS - 1)),
            lambda i: F.concat(F.lit(prefix), F.get("pairs", i)),
        )

    sent, opened = F.col("sent"), F.col("opened")
    numeric_names = F.lit(list(EXPORT_TYPES))
    n_columns = F.size("names")
    n_pairs = F.size("pairs")
    # If all required columns are present, the count check rules out duplicate or unknown columns.
    is_valid = (
        n_pairs.between(1, MAX_SLOTS)
        & (F.size(F.array_except(numeric_names, "names")) == 0)
        & (n_columns == len(EXPORT_TYPES) + 2 * n_pairs)
    )
    expected = F.concat(numeric_names, build_slot_names("TS"), build_slot_names("TO"))
    positions = F.transform(
        expected, lambda name: F.zeroifnull(F.array_position("names", name))
    )
    return (
        lines.filter((F.col("line_no") == 1) & (F.col("line_text") != ""))
        .select("file_name", F.split("line_text", ",").alias("names"))
        .withColumns(
            {"sent": _parse_slot_numbers("TS"), "opened": _parse_slot_numbers("TO")}
        )
        .withColumn("pairs", F.sort_array(F.array_intersect(sent, opened)))
        .select(
            "file_name",
            n_columns.alias("n_columns"),
            n_pairs.alias("n_pairs"),
            (F.size(sent) + F.size(opened) - 2 * n_pairs).alias("n_unpaired"),
            F.array_min(F.concat(sent, opened)).alias("first_slot"),
            is_valid.alias("is_valid"),
            positions.cast("array<tinyint>").alias("positions"),
        )
    )


def validate_headers(lines: DataFrame) -> DataFrame:
    """Return the header layout and data line count of each file, including headerless files."""
    line_counts = lines.groupBy("file_name").agg(
        F.count_if(_is_data_line()).alias("n_data_lines")
    )
    layouts = parse_header_layouts(lines).drop("positions")
    return (
        line_counts.join(layouts, "file_name", "left")
        .fillna({"n_columns": 0, "n_pairs": 0, "n_unpaired": 0, "is_valid": False})
        .select(*layouts.columns, "n_data_lines")
    )


def _cell(position: Column) -> Column:
    """Return the field of ``texts`` at a 1-based position, or null if it is empty or ``NaN``."""
    text = F.get("texts", position.cast("int") - 1)
    return F.when(~text.isin("", "NaN"), text)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return every data line with its file's ``positions`` and a rejection ``reason``.

    The reason is null for a valid line; otherwise it is the first that applies of ``bad_header``,
    ``cell_count`` and ``bad_number``. Numeric fields are nullable; clock fields are not validated.
    """

    def is_bad_number(name: str, data_type: str) -> Column:
        text = F.col(name)
        is_valid = text.rlike(_NUMBER_FORMATS[data_type]) & is_finite(
            text.try_cast(data_type)
        )
        return text.isNotNull() & ~is_valid.eqNullSafe(True)

    numeric_cols = {
        name: _cell(F.col("positions")[i]) for i, name in enumerate(EXPORT_TYPES)
    }
    bad_number_flags = F.array(
        [is_bad_number(*field) for field in EXPORT_TYPES.items()]
    )
    reason = (
        F.when(F.col("positions").isNull(), "bad_header")
        .when(F.size("texts") != F.col("n_columns"), "cell_count")
        .when(F.array_contains(bad_number_flags, True), "bad_number")
    )
    layouts = parse_header_layouts(lines).select(
        "file_name",
        "n_columns",
        F.when(F.col("is_valid"), F.col("positions")).alias("positions"),
    )
    return (
        join_summary(lines.filter(_is_data_line()), layouts, ["file_name"], "left")
        .withColumn("texts", F.split("line_text", ","))
        .withColumns(numeric_cols)
        .withColumn("reason", reason)
        .transform(pin_column, "reason")
        .select("file_name", "line_no", "line_text", "positions", "reason")
    )


def rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and reason so that they can be repaired."""
    rejected = validated_lines.filter(F.col("reason").isNotNull())
    return rejected.select("file_name", "line_no", "reason", "line_text")


def build_history_from_valid_lines(
    validated_lines: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Parse valid lines into a wide history, assigning IDs from 1 by file name and line number."""
    types = {name.lower(): data_type for name, data_type in EXPORT_TYPES.items()}
    types |= dict.fromkeys(CLOCK_COLUMNS, "STRING")
    accepted = validated_lines.filter(F.col("reason").isNull())
    # A raw line is smaller than its parsed fields, so split it only after the shuffle.
    numbered = (
        with_row_id(
            accepted, ["file_name", "line_no"], "customer_id", keep=scratch.store
        )
        .withColumn("texts", F.split("line_text", ","))
        .withColumn("cells", F.transform("positions", _cell))
    )
    return numbered.selectExpr(
        "customer_id",
        "file_name",
        "line_no",
        *(
            f"CAST(cells[{i}] AS {types[name]}) AS {name}"
            for i, name in enumerate(types)
        ),
    )
