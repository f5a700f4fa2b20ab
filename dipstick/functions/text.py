"""Column expressions for name formatting, tokenization and strict number parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = " \t\n\v\f\r"


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches ``pattern``. Unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip(text: Column | str) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(ASCII_WHITE_SPACE))


def words(text: Column | str) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def parse_unsigned_int(
    text: Column, data_type: str = "bigint", most_digits: int | None = None
) -> Column:
    """Parse a digits-only string as ``data_type``, returning null on invalid input or overflow."""
    pattern = rf"\d{{1,{most_digits}}}" if most_digits else r"\d+"
    return F.when(matches_fully(text, pattern), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal such as ``-12.5`` as a double. Forms like ``1e3``, ``.5`` and ``NaN`` yield null."""
    return F.when(matches_fully(text, r"-?\d+(?:\.\d+)?"), text.try_cast("double"))


def format_display_name(name: Column | str) -> Column:
    """Format a name for display by normalizing whitespace and capitalizing words.

    Words of one or two characters are preserved as abbreviations: `` diesel  HD`` becomes ``Diesel HD``.
    """

    def capitalize_word(word: Column) -> Column:
        capitalized = F.concat(
            F.upper(F.left(word, F.lit(1))), F.lower(F.substr(word, F.lit(2)))
        )
        return F.when(F.length(word) > 2, capitalized).otherwise(word)

    return F.array_join(F.transform(words(name), capitalize_word), " ")


def null_to_empty(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def tank_label(
    tank_name_col: str = "tank_name", product_name_col: str = "product_name"
) -> Column:
    """Build a storage's display label, e.g. ``Tank 1 (Diesel)``."""
    return F.concat(
        null_to_empty(tank_name_col),
        F.lit(" ("),
        null_to_empty(product_name_col),
        F.lit(")"),
    )


def natural_sort_key(name: Column | str) -> Column:
    """Build a natural sort key that orders ``Mart 3`` before ``Mart 10``.

    The key has one element per numeric or non-numeric segment. Numeric segments sort first and are
    length-prefixed, so numbers of any size compare by value.
    """

    def encode_segment(segment: Column) -> Column:
        digits = F.regexp_replace(segment, r"\A0+", "")
        numeric_key = F.concat(
            F.lit("0"), F.lpad(F.length(digits).cast("string"), 10, "0"), digits
        )
        return F.when(segment.rlike(r"\A\d"), numeric_key).otherwise(
            F.concat(F.lit("1"), segment)
        )

    return F.transform(F.regexp_extract_all(name, F.lit(r"\d+|\D+"), 0), encode_segment)
