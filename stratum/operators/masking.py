"""Column masks that depend on the reader's role.

Masking produces masked data; it is not access control (whoever can read the source
files sees clear values).  Spark has no current-role function, so the role is an
argument.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

ADMIN_ROLES = ("SALES_ADMIN", "MARKET_ADMIN")
PHONE_PREFIX_MASK = "##-###-###-"


def mask_partial(column: str, role: str, allowed: Sequence[str] = ADMIN_ROLES,
                 prefix: str = PHONE_PREFIX_MASK, keep_from: int = 12, keep_len: int = 4) -> Column:
    """Allowed roles see the value; others see ``prefix`` and characters ``keep_from``.. of it. NULL stays NULL."""
    if role in allowed:
        return F.col(column)
    return F.concat(F.lit(prefix), F.substring(F.col(column), keep_from, keep_len))


def mask_constant(column: str, value, data_type: DataType, role: str,
                  allowed: Sequence[str] = ADMIN_ROLES) -> Column:
    """Allowed roles see the value; others see a constant, NULL rows included.

    The constant must fit the column's type; a value that does not convert is rejected.
    """
    if role in allowed:
        return F.col(column)
    literal = F.lit(value)
    if data_type.typeName() in ("double", "float", "long", "integer", "short", "decimal") and isinstance(value, str):
        raise ValueError(f"mask value {value!r} does not fit numeric column {column}")
    return literal.cast(data_type)


def apply_masks(df: DataFrame, masks: Mapping[str, Column]) -> DataFrame:
    """Replace the masked columns in place, keeping column order."""
    return df.withColumns(dict(masks))
