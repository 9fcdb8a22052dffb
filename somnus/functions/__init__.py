"""Column expressions used across the jobs; all run inside the JVM."""

from somnus.functions.ids import (
    file_number,
    folder_of,
    integer_text,
    name_of,
    recording_id,
    study_id_part,
)
from somnus.functions.labels import (
    label_array,
    pair_count,
    shortest_length,
)
from somnus.functions.numeric import half_even_long, nan_to_null

__all__ = [
    "file_number",
    "folder_of",
    "half_even_long",
    "integer_text",
    "label_array",
    "name_of",
    "nan_to_null",
    "pair_count",
    "recording_id",
    "shortest_length",
    "study_id_part",
]
