"""Lossless encoding for monthly amounts, which compress poorly as plain columns.

Parquet compresses each column independently, and unrounded amounts have high entropy. The
redundancy is across columns: a month's opening balance is almost byte-identical to the previous
closing balance, and some amounts are the same fraction of the balance in many rows. Packing exposes
these patterns to the codec. All doubles round-trip exactly; only the compression ratio depends on
the patterns being present.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PACKED_METADATA_KEY = "poolspeed.packed"


def pack_amounts(
    df: DataFrame, opening_col: str, closing_col: str, scaled_cols: Sequence[str]
) -> DataFrame:
    """Encode double columns for a ``StoredTable``, which decodes them on read.

    The opening and closing balances are stored in one array. Each of ``scaled_cols`` is stored as a
    ratio to the opening balance, or unscaled where the ratio would not round-trip exactly.
    """
    layout = {
        "columns": df.columns,
        "balances": [opening_col, closing_col],
        "scaled": list(scaled_cols),
    }
    balances = F.array(opening_col, closing_col)
    packed_cols = [
        balances.alias(
            f"{opening_col}_and_{closing_col}", metadata={_PACKED_METADATA_KEY: layout}
        )
    ]
    for name in scaled_cols:
        ratio = F.try_divide(name, opening_col)
        is_lossless = (ratio * F.col(opening_col)).eqNullSafe(F.col(name))
        packed_cols.append(F.when(is_lossless, ratio).alias(f"{name}_share"))
        packed_cols.append(F.when(~is_lossless, F.col(name)).alias(f"{name}_unscaled"))
    return df.select("*", *packed_cols).drop(opening_col, closing_col, *scaled_cols)


def unpack_amounts(df: DataFrame) -> DataFrame:
    """Decode the output of ``pack_amounts``. Return ``df`` unchanged if it is not packed."""
    packed_field = next(
        (field for field in df.schema if _PACKED_METADATA_KEY in field.metadata), None
    )
    if packed_field is None:
        return df
    layout = packed_field.metadata[_PACKED_METADATA_KEY]
    balances = F.col(packed_field.name)
    amounts = {name: balances[index] for index, name in enumerate(layout["balances"])}
    for name in layout["scaled"]:
        amounts[name] = F.coalesce(
            f"{name}_unscaled", F.col(f"{name}_share") * balances[0]
        )
    return df.withColumns(amounts).select(*layout["columns"])
