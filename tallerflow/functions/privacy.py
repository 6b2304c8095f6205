"""Salted pseudonyms for bus plates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallerflow.functions.text import lit_sql, q, strip_sql


def pseudonym(name: str, salt: str = "") -> Column:
    """Lower-case hex SHA-256 of salt + the value with outer white space removed.

    A null value stays null.  The salt is a literal of the expression only; it
    is never written to any output column.
    """
    value = f"CAST({q(name)} AS STRING)"
    return F.expr(f"CASE WHEN {value} IS NOT NULL THEN "
                  f"sha2(concat({lit_sql(salt)}, {strip_sql(value)}), 256) END")
