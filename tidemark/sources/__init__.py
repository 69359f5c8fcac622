"""Sources and sinks: record streams and the CSV archive."""

from tidemark.sources.archive import (
    FLAT,
    LEGACY,
    PARTITIONED,
    ArchiveFormat,
    ArchiveLayoutError,
    ArchiveNotFound,
    append_batch,
    append_spread,
    archive_count,
    check_layout,
    layout_of,
    prepare_batch,
    read_archive,
    scan_raw_lines,
    write_archive,
)
from tidemark.sources.envelope import (
    EARLIEST,
    ENVELOPE,
    LATEST,
    file_stream,
    kafka_options,
    kafka_stream,
    starting_offsets_json,
)

__all__ = [
    "EARLIEST",
    "ENVELOPE",
    "FLAT",
    "LATEST",
    "LEGACY",
    "PARTITIONED",
    "ArchiveFormat",
    "ArchiveLayoutError",
    "ArchiveNotFound",
    "append_batch",
    "append_spread",
    "archive_count",
    "check_layout",
    "file_stream",
    "kafka_options",
    "kafka_stream",
    "layout_of",
    "prepare_batch",
    "read_archive",
    "scan_raw_lines",
    "starting_offsets_json",
    "write_archive",
]
