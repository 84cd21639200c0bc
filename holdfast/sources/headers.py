"""Layouts of the two export files, mapping their varying column headers to canonical fields.

Fields are resolved in the order listed, by canonical name first and then by alias. Each column is matched at most
once, leftmost first. A lone ``plan_end_date`` column is therefore mapped to the cancel date.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.text import strip

_SEPARATORS = "[- /]"


@dataclass(frozen=True)
class ExportLayout:
    """The file name, field aliases and required fields of one type of export file."""

    file_name: str
    aliases: Mapping[str, tuple[str, ...]]
    required: tuple[str, ...]

    @property
    def fields(self) -> list[str]:
        return list(self.aliases)

    def places_in(self, headers: Sequence[str]) -> dict[str, int]:
        """Map each field found in a file's ``headers`` to its zero-based column index."""
        unused = {
            index: re.sub(_SEPARATORS, "_", header).replace("__", "_").strip().lower()
            for index, header in enumerate(headers)
        }
        field_indices = {}
        for field, aliases in self.aliases.items():
            matches = [
                index
                for candidate in (field, *aliases)
                for index, name in unused.items()
                if name == candidate
            ]
            if matches:
                field_indices[field] = matches[0]
                del unused[matches[0]]
        return field_indices

    def places(self, headers: Column) -> Column:
        """Build the column expression equivalent of ``places_in``: an array with one index or null per field."""
        normalized_headers = F.transform(
            headers,
            lambda header: F.lower(
                strip(
                    F.replace(
                        F.regexp_replace(header, _SEPARATORS, "_"),
                        F.lit("__"),
                        F.lit("_"),
                    )
                )
            ),
        )

        def resolve_field(acc: Column, candidates: Column) -> Column:
            indices = F.transform(
                candidates,
                lambda name: (F.array_position(acc["unused"], name) - 1).cast("int"),
            )
            match_index = F.get(F.filter(indices, lambda index: index >= 0), 0)
            unused = F.transform(
                acc["unused"],
                lambda name, index: F.when(~match_index.eqNullSafe(index), name),
            )
            return F.struct(
                unused.alias("unused"),
                F.array_append(acc["places"], match_index).alias("places"),
            )

        initial = F.struct(normalized_headers, F.array()).cast(
            "struct<unused: array<string>, places: array<int>>"
        )
        candidates_by_field = F.array(
            *(F.lit([field, *aliases]) for field, aliases in self.aliases.items())
        )
        return F.aggregate(
            candidates_by_field, initial, resolve_field, lambda acc: acc["places"]
        )


# Export file names, canonical fields and their header aliases.
ATTENDANCE = ExportLayout(
    "Attendance.csv",
    {
        "member_id": ("memberid", "member"),
        "class_ts": ("datetime", "checkin_time", "check_in_time"),
        "class_type": (),
    },
    required=("member_id", "class_ts"),
)
MEMBERS = ExportLayout(
    "Members.csv",
    {
        "member_id": ("memberid", "id"),
        "status": ("membership_status",),
        "plan": ("plan_name", "membership_type"),
        "member_since": ("membersince", "first_checkin", "first_seen"),
        "plan_cancel_date": ("cancel_date", "plan_end_date", "plancanceldate"),
        "plan_end_date": ("membership_end_date", "end_date", "planenddate"),
        "first_name": ("firstname", "first"),
        "last_name": ("lastname", "last"),
    },
    required=("member_id",),
)
