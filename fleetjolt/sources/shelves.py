"""Hierarchical layout for numbered folders that keeps directory listings small at any folder count.

Folders numbered below 100 are stored at the top level. Later ones are grouped by hundreds into ``shelf-`` directories,
which are nested the same way. Paths sort in numeric order, so following the last entry at each level finds the latest.
"""

from collections.abc import Iterator

from pyspark.sql import SparkSession

from fleetjolt.sources.files import matching_names

SHELF_SIZE = 100

_ENTRY_GLOB = f"{{{'[0-9]' * 10},shelf}}-*"


def iter_newest_first(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield numbered folder paths relative to ``folder``, newest first. Subdirectories are listed lazily."""
    for name in reversed(matching_names(spark, folder, _ENTRY_GLOB)):
        if name.startswith("shelf-"):
            yield from (
                f"{name}/{subpath}"
                for subpath in iter_newest_first(spark, f"{folder}/{name}")
            )
        else:
            yield name


def next_folder_path(newest: str | None, kind: str) -> str:
    """Return the folder path after ``newest`` (or the first path if there is none), suffixed with ``kind``."""
    number = int(newest.rpartition("/")[2].partition("-")[0]) + 1 if newest else 1
    parts = [f"{number:010d}-{kind}"]
    group_number = number
    while group_number := group_number // SHELF_SIZE:
        parts.append(f"shelf-{len(parts):02d}-{group_number:010d}")
    return "/".join(reversed(parts))
