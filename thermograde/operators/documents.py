"""Graded protocols as HTML pages, built as blocks that form a page when they are joined in order.

Stored text is escaped, so it shows as it was typed even if it looks like
markup. End tags that HTML lets a page leave out (of its body and root) are
left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograde.functions.display import show_count, show_date, show_decimal
from thermograde.functions.time import as_date
from thermograde.operators.common import bounded_broadcast, row_numbers
from thermograde.operators.presentation import first_spellings, protocol_sections
from thermograde.session import write_once

HEADER, SUMMARY, SECTION, FINDING, SIGNATURE = "HEADER", "SUMMARY", "SECTION", "FINDING", "SIGNATURE"

START = (
    '<!DOCTYPE html>\n<html lang="ru">\n<head><meta charset="utf-8"><title>{0}</title>'
    "<style>b, h1, h3 {{ white-space: pre-wrap }}</style></head>\n<body>\n"
)
VERDICTS = {
    "WITHIN_NORM": "нагрев в пределах нормы",
    "IMMEDIATE_REPAIR": "немедленно вывести в ремонт",
    "REPAIR": "вывести в ремонт",
    "MONITOR": "наблюдать за развитием",
}


def escaped(text: Column) -> Column:
    """Text that HTML shows as it is."""
    for sign, name in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        text = F.replace(text, F.lit(sign), F.lit(name))
    return text


def _filled(template: str, *values: Column) -> Column:
    """``template`` with its places ``{0}``, ``{1}``, ... filled by escaped values; a null one is shown as a dash."""
    parts = template.format(*(f"\0{i}\0" for i in range(len(values)))).split("\0")
    shown = [F.coalesce(escaped(values[int(p)]), F.lit("—")) if i % 2 else F.lit(p) for i, p in enumerate(parts)]
    return F.concat(*shown)


def _line(label: str, *values: Column, unit: str = "") -> Column:
    """A labelled line of values; null where the first one is."""
    places = " / ".join(f"<b>{{{i}}}</b>" for i in range(len(values)))
    return F.when(values[0].isNotNull(), _filled(f"<p>{label}: {places}{unit}</p>\n", *values))


def _temperature(label: str, value: Column) -> Column:
    return F.when(value.isNotNull(), _line(label, show_decimal(value, 2), unit=" °C"))


def header_content(period: str) -> Column:
    title = f"Протокол тепловизионного обследования за {period}"
    return F.concat(
        _filled(START, F.concat(F.coalesce("plant_name", F.lit("")), F.lit(f". {title}"))),
        _filled(f"<h1>{{0}}</h1>\n<p>{title}</p>\n", F.col("plant_name")),
        _filled("<p>Типы оборудования: <b>{0}</b></p>\n", F.col("equipment_types")),
        _filled("<p>Контрольных точек: <b>{0}</b>, термоиндикаторов: <b>{1}</b></p>\n",
                F.when(F.col("total_points").isNotNull(), show_count(F.col("total_points"))),
                F.when(F.col("total_stickers").isNotNull(), show_count(F.col("total_stickers")))),
        _filled("<p>Обследовали: <b>{0}</b></p>\n<p>Даты осмотров: <b>{1}</b></p>\n", F.col("inspectors"), F.col("dates")),
    )


def finding_content() -> Column:
    """A finding's number, place, photos, readings, rises and verdict; the camera's only if its test was ready."""
    c = F.col
    keys = F.concat(*(F.coalesce(c(k), F.array().cast("array<string>")) for k in ("visual_image_ids", "thermal_image_ids")))
    photos = F.transform(keys, lambda key: _filled('<img src="{0}" alt="{0}">\n', key))
    sticker = F.when(
        c("is_sticker_present"), _filled("<p>Термоиндикатор <b>{0}</b>: <b>{1}</b></p>\n", c("sticker_name"), c("t_sticker"))
    ).otherwise(F.lit("<p>Термоиндикатора нет</p>\n"))
    camera = [
        _temperature("Температура узла", c("t_observed")),
        _temperature("Окружающая среда", c("t_environment")),
        _temperature("Такой же узел", c("t_similar_unit")),
        _line("Ток, измеренный и номинальный", *(F.when(c(k).isNotNull(), show_decimal(c(k), 2)) for k in ("measured_current", "nominal_current")), unit=" А"),
        F.when(c("measured_current").isNull(), _line("Номинальный ток", F.when(c("nominal_current").isNotNull(), show_decimal(c("nominal_current"), 2)), unit=" А")),
        _temperature("Превышение над окружающей средой", c("rise")),
        _temperature("Превышение при половинной нагрузке", c("rise_50")),
        _temperature("Превышение при полной нагрузке", c("rise_100")),
    ]
    words = F.create_map(*(F.lit(x) for pair in VERDICTS.items() for x in pair))
    return F.concat(
        _filled("<article>\n<h3>{0}. {1}</h3>\n<p><b>{2}</b>, узел <b>{3}</b>, {4}</p>\n", c("row_number").cast("string"),
                c("full_equipment_name"), c("defect_type_name"), c("unit_name"), show_date(c("started_at"))),
        F.when(F.size(keys) > 0, F.array_join(photos, "")).otherwise(F.lit("<p>Фотографий нет</p>\n")),
        sticker,
        F.when(c("is_test_ready"), F.concat(*(F.coalesce(line, F.lit("")) for line in camera))).otherwise(F.lit("")),
        F.when(c("verdict").isNotNull(), _filled('<p class="{0}">Вывод: <b>{1}</b></p>\n', c("verdict"), words[c("verdict")])).otherwise(F.lit("")),
        F.lit("</article>"),
    )


def protocol_blocks(header: DataFrame, summary: DataFrame, graded: DataFrame, period_start, period_end) -> DataFrame:
    """The blocks of every plant's document: ``plant_id``, ``position``, ``block``, ``step_id`` and ``content``.

    ``header`` is a protocol header per plant with ``plant_name``;
    ``summary`` has the totals per plant, facility and folder; ``graded``
    are graded-protocol rows with their verdicts and rises. Positions run
    from 1 within each plant.
    """
    none = F.lit(None).cast("long")

    def blocks(df: DataFrame, block: str, content: Column, position: Column, step=none):
        place = position.cast("long").alias("position"), F.lit(block).alias("block"), step.alias("step_id")
        return df.select("plant_id", *place, content.alias("content"))

    # Positions are counted from numbers and totals, so that the long blocks themselves are never sorted.
    numbers = write_once(protocol_sections(graded), "sections")
    folders = [F.col(c).asc_nulls_last() for c in ("facility_name", "full_folder_name")]
    lines = write_once(row_numbers(summary, ["plant_id"], folders, "line"), "summary")
    opened = F.sort_array(F.collect_list(F.when(F.col("section_start"), F.col("row_number"))))
    totals = header.select("plant_id").join(lines.groupBy("plant_id").agg(F.count("*").alias("lines")), "plant_id", "left").join(
        numbers.groupBy("plant_id").agg(F.count("*").alias("findings"), opened.alias("opened")), "plant_id", "left"
    )
    totals = write_once(totals.fillna(0, ["lines", "findings"]), "totals")
    places = bounded_broadcast(totals)

    findings = graded.join(numbers.drop("plant_id"), "step_id").join(places, "plant_id")
    headings = F.size(F.filter("opened", lambda first: first <= F.col("row_number")))
    position = 1 + F.col("lines") + F.col("row_number") + headings
    names = first_spellings(graded, "full_name", non_empty=True)
    signed = names.select("plant_id", F.posexplode("full_name").alias("number", "name")).join(places, "plant_id")
    sums = [F.when(F.col(c).isNotNull(), show_count(F.col(c))) for c in ("total_point_count", "total_sticker_count")]
    sign = "<p>Подпись: ______________ <b>{0}</b></p>"
    period = f"{as_date(period_start):%d.%m.%Y} — {as_date(period_end):%d.%m.%Y}"
    every = [
        blocks(header, HEADER, header_content(period), F.lit(1)),
        blocks(
            lines, SUMMARY,
            _filled("<p><b>{0}</b>, <b>{1}</b>: точек {2}, термоиндикаторов {3}</p>", F.col("facility_name"), F.col("full_folder_name"), *sums),
            1 + F.col("line"),
        ),
        # A section's heading stands just before its first finding.
        blocks(findings.where("section_start"), SECTION, _filled("<h2>{0}</h2>", F.col("section_label")), position - 1),
        blocks(findings, FINDING, finding_content(), position, step=F.col("step_id")),
        blocks(signed, SIGNATURE, _filled(sign, F.col("name")), 2 + F.col("lines") + F.col("findings") + F.size("opened") + F.col("number")),
        blocks(totals.where("findings = 0"), SIGNATURE, F.lit(sign.format("")), 2 + F.col("lines")),
    ]
    together = every[0]
    for more in every[1:]:
        together = together.unionByName(more)
    return together
