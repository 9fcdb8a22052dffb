"""Identifiers encoded in paths and records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from somnus.schema import STUDY_PREFIX


def recording_id(
    path: str | Column = "file_path",
    subject: str | Column = "subject",
    night: str | Column = "night",
) -> Column:
    """``path|subject|night``: a night as delivered by one file.

    Subject and night alone do not identify a recording: the same codes can
    come from several files, and one file can carry several nights.
    """
    return F.concat(F.col(path) if isinstance(path, str) else path, F.lit("|"),
                    F.col(subject) if isinstance(subject, str) else subject, F.lit("|"),
                    F.col(night) if isinstance(night, str) else night)


def integer_text(text: str | Column) -> Column:
    """True when the text is a whole number that fits an int (as ``int()`` reads it)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(
        col.rlike(r"^\s*[+-]?[0-9]+\s*$") & F.trim(col).try_cast("int").isNotNull(),
        F.lit(False),
    )


def name_of(path: str | Column) -> Column:
    """File name: the text after the last '/'."""
    col = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(col, r"([^/]*)$", 1)


def folder_of(path: str | Column) -> Column:
    """Folder: the text before the last '/' (empty when there is none)."""
    col = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(col, r"^(.*)/[^/]*$", 1)


def file_number(path: str | Column) -> Column:
    """K of a file named ``file_K.json`` (K without leading zeros), else null."""
    digits = F.regexp_extract(name_of(path), r"^file_(0|[1-9][0-9]*)\.json$", 1)
    return F.when(digits != "", digits.try_cast("int"))


def study_id_part(path: str | Column, part: int, prefix: str = STUDY_PREFIX) -> Column:
    """Subject (part 1, two digits) or night (part 2, one digit) of a study path.

    The last occurrence of ``prefix`` followed by three digits anywhere in the
    path wins, so a folder named like a recording only counts when the file
    name carries no code.  Null when the path holds no code.
    """
    col = F.col(path) if isinstance(path, str) else path
    pattern = rf".*{prefix}([0-9]{{2}})([0-9])"
    value = F.regexp_extract(col, pattern, part)
    return F.when(col.rlike(f"{prefix}[0-9]{{3}}"), value)
