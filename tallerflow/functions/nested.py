"""Summaries of the nested lists carried by each work order.

``repuestos`` is a list of part structs, ``uuid_gestion`` and ``insumos`` are
lists of strings.  All summaries are higher-order array expressions, so they
run row-local with no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallerflow.functions.numeric import decimal_sql
from tallerflow.functions.text import nested_text_sql, q

SEP = " | "


def items_sql(list_sql: str) -> str:
    """Normalised non-empty string items of a list (null list -> empty)."""
    return (f"filter(transform(coalesce({list_sql}, CAST(array() AS ARRAY<STRING>)), "
            f"e -> {nested_text_sql('e')}), e -> e <> '')")


def sorted_set_sql(arr_sql: str) -> str:
    """Distinct items sorted by code point and joined with ' | '."""
    return f"array_join(array_sort(array_distinct({arr_sql})), '{SEP}')"


def normalised_items(list_name: str) -> Column:
    return F.expr(items_sql(q(list_name)))


def list_summary(list_name: str, prefix: str) -> list[Column]:
    """<prefix>_count, <prefix>_unique_count and <prefix>_texto of a string list."""
    items = items_sql(q(list_name))
    return [
        F.expr(f"size({items})").alias(f"{prefix}_count"),
        F.expr(f"size(array_distinct({items}))").alias(f"{prefix}_unique_count"),
        F.expr(sorted_set_sql(items)).alias(f"{prefix}_texto"),
    ]


def part_items_sql(list_sql: str) -> str:
    """Non-null part structs of a repuestos list (null list -> empty)."""
    return f"filter(coalesce({list_sql}, array()), x -> x IS NOT NULL)"


def quantity_sql(x: str) -> str:
    """A quantity text parsed as a decimal number and truncated toward zero;
    null when unparsable or not finite."""
    d = decimal_sql(x)
    return f"CASE WHEN isnan({d}) OR abs({d}) = double('inf') THEN NULL ELSE try_cast({d} AS BIGINT) END"


def field_texts_sql(items: str, field: str) -> str:
    return f"filter(transform({items}, x -> {nested_text_sql('x.' + field)}), t -> t <> '')"


def parts_summary(list_name: str = "repuestos") -> list[Column]:
    """The ten repuestos_* summary columns of a part list."""
    items = part_items_sql(q(list_name))
    codes = field_texts_sql(items, "repuesto_codigo")
    descs = field_texts_sql(items, "repuesto_descripcion")
    types = field_texts_sql(items, "repuesto_tipo")
    brands = field_texts_sql(items, "repuesto_marca")
    qty = f"aggregate({items}, 0L, (acc, x) -> acc + coalesce({quantity_sql('x.repuesto_cantidad')}, 0L))"
    return [
        F.expr(f"size({items})").alias("repuestos_count"),
        F.expr(qty).alias("repuestos_cantidad_total"),
        F.expr(f"size(array_distinct({codes}))").alias("repuestos_codigos_unicos"),
        F.expr(f"size(array_distinct({descs}))").alias("repuestos_descripciones_unicas"),
        F.expr(f"size(filter({types}, t -> t = 'ORIGINAL'))").alias("repuestos_original_count"),
        F.expr(f"size({brands})").alias("repuestos_marca_count"),
        F.expr(sorted_set_sql(codes)).alias("repuestos_codigo_texto"),
        F.expr(sorted_set_sql(descs)).alias("repuestos_descripcion_texto"),
        F.expr(sorted_set_sql(types)).alias("repuestos_tipo_texto"),
        F.expr(sorted_set_sql(brands)).alias("repuestos_marca_texto"),
    ]
