"""Text expressions for names, paths and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sentinel option that switches a facility or folder filter off.
ALL_OPTION = "-= ВСЕ =-"

PATH_SEPARATOR = " > "


def full_equipment_name(facility_name: Column, path: Column) -> Column:
    """``facility > path``; null if either is null."""
    return F.concat(facility_name, F.lit(PATH_SEPARATOR), path)


def folder_name(path: Column, name: Column) -> Column:
    """The folder of a node: its path without `` > <name>``, with `` >`` shown as `` -``.

    Every occurrence of `` > <name>`` is removed, so a folder that repeats
    the node's name loses it too; a top-level node keeps its own name.
    """
    return F.replace(F.replace(path, F.concat(F.lit(PATH_SEPARATOR), name), F.lit("")), F.lit(" >"), F.lit(" -"))


def flat_path(facility_name: Column, path: Column, separator: str = " ") -> Column:
    """``facility`` and path joined by a space, each `` > `` replaced by ``separator``."""
    return F.concat(facility_name, F.lit(separator), F.replace(path, F.lit(PATH_SEPARATOR), F.lit(separator)))


def image_key(image_id: Column) -> Column:
    """``<image id>.jpg``, the object key of a photo."""
    return F.concat(image_id.cast("string"), F.lit(".jpg"))


def equipment_class(type_name: Column) -> Column:
    """MOTOR when the type name contains lower-case ``двигатель``, otherwise PANEL.

    The match is case-sensitive: ``Двигатель насоса`` and a null type are PANEL.
    """
    return F.when(type_name.contains("двигатель"), F.lit("MOTOR")).otherwise(F.lit("PANEL"))


def zero_as_one(col: Column) -> Column:
    """Shows a temperature of exactly 0 as 1 (display only)."""
    return F.when(col == 0, F.lit(1).cast("decimal(8,2)")).otherwise(col)
