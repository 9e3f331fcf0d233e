"""String formatting for numbers and names. Each function takes column names."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, expr, lit, regexp_replace

# Matches any character that is not allowed in a topic name.
_INVALID_TOPIC_CHAR_PATTERN = "[^A-Za-z0-9._-]"
# Topics safe in a directory name on any file system. Spark's file listing skips "*._COPYING_".
_SAFE_DIR_NAME_PATTERN = r"\A[\w.-]{1,200}\z(?<!\._COPYING_)"


def _format_double_sql(value: str) -> str:
    """Return SQL that formats any double as its shortest string, using Spark's bundled Jackson.

    A cast is faster, but before version 19 Java prints extra digits for some very large and very
    small numbers.
    """
    return f"reflect('com.fasterxml.jackson.core.io.NumberOutput', 'toString', {value}, true)"


def shortest_decimal(value: str) -> Column:
    """Format a double as the shortest string that round-trips, e.g. 470.0, 0.001, 1.25E7."""
    is_extreme = f"abs({value}) NOT BETWEEN 1e-3 AND 1e15"
    return expr(f"if({is_extreme}, {_format_double_sql(value)}, string({value}))")


def two_decimals(value: str) -> Column:
    """Round the shortest decimal form to two places, half away from zero, with no exponent."""
    scientific = _format_double_sql(f"abs({value})")
    digits = f"replace(substring_index({scientific}, 'E', 1), '.', '')"
    integer_part = (
        f"rpad({digits}, int(substring_index({scientific}, 'E', -1)) + 1, '0')"
    )
    return expr(f"""
        CASE WHEN abs({value}) >= 1e16 AND abs({value}) < double('Infinity')
             THEN concat(if({value} < 0, '-', ''), {integer_part}, '.00')
             WHEN {value} IS NOT NULL THEN format_string('%.2f', {value}) END""")


def format_value_line(label: str, value: str, prefix: str = "") -> Column:
    """Format a board or report line as ``label = 12.34``. Return null if the value is null."""
    display_label = coalesce(label, lit("null"))
    return concat(lit(prefix), display_label, lit(" = "), two_decimals(value))


def topic_name(name: str) -> Column:
    """Sanitise ``name`` for use as a topic by replacing each invalid character with ``_``."""
    return regexp_replace(name, _INVALID_TOPIC_CHAR_PATTERN, "_")


def folder_name(topic: str) -> Column:
    """Return a unique directory name for a topic: the topic itself if safe, otherwise its hash.

    Reply topics come from record headers, so they can be empty, very long or contain any character.
    """
    digest = f"concat('~', sha2({topic}, 256))"
    return expr(f"if({topic} RLIKE r'{_SAFE_DIR_NAME_PATTERN}', {topic}, {digest})")
