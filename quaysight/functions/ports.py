"""Port text standardization against the port dimension.

Raw port text is mapped to a LOCODE by: null or empty -> 'UNKNOWN'; otherwise
strip outer white space, then a known code (upper case), then a known alias
(lower case), else the stripped text in upper case. The port table is a fixed
business dimension, so its two lookups are broadcast: standardizing a column of
a large feed is a map-side join with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"


# Unicode white space, as removed by a plain text strip (ASCII controls, no-break spaces, ideographic space).
WHITE_SPACE = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
STRIP_PATTERN = f"^{WHITE_SPACE}+|{WHITE_SPACE}+$"


def strip_text(text: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(text, STRIP_PATTERN, "")


def code_lookup(port_codes: DataFrame) -> DataFrame:
    return port_codes.select(F.col("code").alias("_lk_code")).where(F.col("_lk_code").isNotNull()).distinct()


def alias_lookup(port_codes: DataFrame) -> DataFrame:
    """alias -> code; an alias shared by several ports resolves to the smallest code."""
    return (
        port_codes.select(F.explode("aliases").alias("_lk_alias"), F.col("code").alias("_lk_alias_code"))
        .where(F.col("_lk_alias").isNotNull())
        .groupBy("_lk_alias")
        .agg(F.min("_lk_alias_code").alias("_lk_alias_code"))
    )


def standardize_ports(df: DataFrame, port_codes: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add one standardized LOCODE column per raw column: {raw_column: output_column}."""
    codes = F.broadcast(code_lookup(port_codes))
    aliases = F.broadcast(alias_lookup(port_codes))
    out = df
    for i, (raw, target) in enumerate(columns.items()):
        stripped = f"_sp_stripped_{i}"
        code_col, alias_key, alias_code = f"_sp_code_{i}", f"_sp_alias_{i}", f"_sp_alias_code_{i}"
        out = out.withColumn(stripped, strip_text(F.col(raw)))
        out = out.join(
            codes.withColumnRenamed("_lk_code", code_col),
            F.upper(F.col(stripped)) == F.col(code_col),
            "left",
        )
        out = out.join(
            aliases.withColumnRenamed("_lk_alias", alias_key).withColumnRenamed("_lk_alias_code", alias_code),
            F.lower(F.col(stripped)) == F.col(alias_key),
            "left",
        )
        out = out.withColumn(
            target,
            F.when(F.col(raw).isNull() | (F.col(raw) == ""), F.lit(UNKNOWN)).otherwise(
                F.coalesce(F.col(code_col), F.col(alias_code), F.upper(F.col(stripped)))
            ),
        ).drop(stripped, code_col, alias_key, alias_code)
    return out
