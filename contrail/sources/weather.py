"""Fixed-width weather station lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 1-based positions of the fields used: year 16-19, signed temperature 88-92, quality code 93.
YEAR_POS, YEAR_LEN = 16, 4
TEMP_POS, TEMP_LEN = 88, 5
QUALITY_POS = 93
MISSING_TEMPERATURE = "+9999"
VALID_QUALITY = ["0", "1", "4", "5", "9"]


def readings(lines: DataFrame, col: str = "line") -> DataFrame:
    """Year, temperature (tenths of a degree) and quality code of each full-length line."""
    line = F.col(col)
    return (lines.filter(F.length(line) >= QUALITY_POS)
            .select(F.substring(line, YEAR_POS, YEAR_LEN).try_cast("int").alias("year"),
                    F.substring(line, TEMP_POS, TEMP_LEN).alias("_temp"),
                    F.substring(line, QUALITY_POS, 1).alias("quality")))


def max_valid_temperature(lines: DataFrame, col: str = "line") -> DataFrame:
    """Highest valid temperature per year: not missing and with an accepted quality code."""
    r = readings(lines, col)
    valid = r.filter((F.col("_temp") != MISSING_TEMPERATURE)
                     & F.col("quality").isin(VALID_QUALITY)
                     & F.col("_temp").rlike(r"^[+-][0-9]{4}$") & F.col("year").isNotNull())
    return (valid.groupBy("year")
            .agg(F.max(F.col("_temp").cast("int")).alias("max_temperature")))
