"""Required columns for each kind of input."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from screenreach.errors import InputError

# Maps canonical column names to the CSV headers that offices use, preferred spelling first.
HEADERS = {
    "exams": {
        "id": ("ID",),
        "age": ("年齡",),
        "address": ("現住行政區", "現住地行政區"),
        "exam_date": ("篩檢日期",),
        "result": ("篩檢結果",),
    },
    "socio": {
        "id": ("ID",),
        "edu": ("EDUCATION",),
        "eco": ("ECONMIC",),
    },
    "calls": {
        "id": ("ID",),
        "area": ("area",),
        "invite_items": ("invite_items",),
        "trace_time": ("trace_time",),
        "state": ("state",),
    },
    "invitees": {
        "id": ("ID",),
        "first_flag": ("未篩含首篩名單",),
    },
}

KINDS = tuple(HEADERS)

# row_seq is a row's unique position in its source; it breaks ties in favour of the later row.
TABLE_COLUMNS = {
    **{kind: ("row_seq", *columns) for kind, columns in HEADERS.items()},
    "uploads": ("upload_id", "kind", "body"),
}


def require_columns(
    df: DataFrame, columns: Iterable[str], input_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``InputError`` listing the missing columns."""
    missing_columns = [column for column in columns if column not in df.columns]
    if missing_columns:
        raise InputError(
            f"The {input_name} input lacks required columns: {', '.join(missing_columns)}."
        )
    return df
