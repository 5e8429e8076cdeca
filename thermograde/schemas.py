"""Declared schemas of the input tables.

Every table is read with its schema stated here, never inferred, so a
changed export fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

_ID = T.LongType()
_TS = T.TimestampNTZType()
_DEC = T.DecimalType(8, 2)


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PLANT = _struct(("id", _ID), ("name", T.StringType()), ("is_deleted", T.BooleanType()))

FACILITY = _struct(
    ("id", _ID), ("plant_id", _ID), ("name", T.StringType()), ("is_deleted", T.BooleanType())
)

INSPECTOR = _struct(
    ("id", _ID),
    ("full_name", T.StringType()),
    ("position", T.StringType()),
    ("is_deleted", T.BooleanType()),
    ("plant_ids", T.ArrayType(_ID, True)),
)

DEFECT_TYPE = _struct(
    ("id", _ID),
    ("name", T.StringType()),
    ("short_name", T.StringType()),
    ("t_max", _DEC),
    ("t_excess", _DEC),
)

EQUIPMENT = _struct(
    ("id", _ID),
    ("facility_id", _ID),
    ("parent_id", _ID),
    ("name", T.StringType()),
    ("equipment_type_name", T.StringType()),
    ("is_container", T.BooleanType()),
    ("is_deleted", T.BooleanType()),
)

CONTROL_POINT = _struct(
    ("id", _ID),
    ("equipment_id", _ID),
    ("point_count", T.IntegerType()),
    ("sticker_count", T.IntegerType()),
    ("is_deleted", T.BooleanType()),
)

INSPECTION = _struct(
    ("id", _ID),
    ("equipment_id", _ID),
    ("inspector_id", _ID),
    ("started_at", _TS),
    ("status", T.StringType()),
    ("is_deleted", T.BooleanType()),
)

INSPECTION_STEP = _struct(
    ("id", _ID),
    ("inspection_id", _ID),
    ("defect_id", _ID),
    ("defect_type_id", _ID),
    ("sticker_type", T.StringType()),
    ("unit_name", T.StringType()),
    ("started_at", _TS),
    ("is_sticker_present", T.BooleanType()),
    ("t_sticker", T.StringType()),
    ("is_test_ready", T.BooleanType()),
    ("t_environment", _DEC),
    ("t_similar_unit", _DEC),
    ("t_observed", _DEC),
    ("measured_current", _DEC),
    ("nominal_current", _DEC),
    ("is_attention_required", T.BooleanType()),
    ("is_resolved", T.BooleanType()),
    ("is_deleted", T.BooleanType()),
)

EQUIPMENT_DEFECT = _struct(
    ("id", _ID),
    ("equipment_id", _ID),
    ("unit_name", T.StringType()),
    ("status", T.StringType()),
    ("detected_at", _TS),
    ("resolved_at", _TS),
    ("is_deleted", T.BooleanType()),
)

IMAGE = _struct(
    ("id", _ID),
    ("inspection_step_id", _ID),
    ("image_type", T.StringType()),
    ("original_file_name", T.StringType()),
    ("is_deleted", T.BooleanType()),
)

STICKER_INSTALLATION = _struct(
    ("id", _ID),
    ("control_point_id", _ID),
    ("inspector_id", _ID),
    ("installed_at", _TS),
    ("kind", T.StringType()),
    ("count", T.IntegerType()),
)

WORK_LOG = _struct(
    ("id", _ID),
    ("inspector_id", _ID),
    ("plant_id", _ID),
    ("started_at", _TS),
    ("completed_at", _TS),
    ("installation_percentage", T.DecimalType(5, 2)),
    ("crew_ids", T.ArrayType(_ID, True)),
)

# Per-plant service wording and signatories of the service act.
PLANT_REFERENCE = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("plant_name", T.StringType(), True),
        T.StructField(
            "montage",
            _struct(("montage_name", T.StringType()), ("montage_result", T.StringType())),
            True,
        ),
        T.StructField(
            "inspection",
            _struct(("inspection_name", T.StringType()), ("inspection_result", T.StringType())),
            True,
        ),
        T.StructField(
            "signatories",
            T.ArrayType(_struct(("position", T.StringType()), ("full_name", T.StringType()))),
            True,
        ),
    ]
)

TABLES = {
    "plant": PLANT,
    "plant_reference": PLANT_REFERENCE,
    "facility": FACILITY,
    "inspector": INSPECTOR,
    "defect_type": DEFECT_TYPE,
    "equipment": EQUIPMENT,
    "control_point": CONTROL_POINT,
    "inspection": INSPECTION,
    "inspection_step": INSPECTION_STEP,
    "equipment_defect": EQUIPMENT_DEFECT,
    "image": IMAGE,
    "sticker_installation": STICKER_INSTALLATION,
    "work_log": WORK_LOG,
}

# Tables whose size does not grow with the data volume: the fleet's plants,
# facilities, inspectors and defect types.
FIXED_TABLES = ("plant", "facility", "inspector", "defect_type")
